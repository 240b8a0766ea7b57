"""Batch jobs that write tables: presence runs, cases, feed ingestion and table maintenance."""
