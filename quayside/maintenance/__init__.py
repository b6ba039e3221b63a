"""Batch jobs that repair, rewrite and backfill landed tables without modifying their input."""
