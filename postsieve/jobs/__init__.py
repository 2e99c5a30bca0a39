"""Batch jobs that write data: ingestion, replay and post table maintenance."""
