"""Batch jobs that maintain stored tables: ingestion, model stages, backfills, refreshes, merges."""
