"""Configuration-driven feed ingestion on Spark: loads landed files into typed market collections."""
