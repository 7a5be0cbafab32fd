"""Readers for input tables, landing folders, and feed file contents."""
