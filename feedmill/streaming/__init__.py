"""Structured Streaming jobs, and utilities to backfill them from stored tables."""
