"""Variants of the monthly ranking, and reports that explain and validate it."""
