"""Structured Streaming jobs that keep tables up to date and handle out-of-order data."""
