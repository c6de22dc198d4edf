"""Loads built from the operators: daily, backfill, as-of and history."""
