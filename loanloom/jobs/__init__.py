"""Idempotent batch jobs that read stored data, apply the transformation plans and write the results."""
