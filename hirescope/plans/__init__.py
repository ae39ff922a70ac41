"""Idempotent batch jobs that read from the lake, apply operators and write the results."""
