"""Reusable DataFrame transformations, independent of storage paths and specific models."""
