"""Idempotent batch jobs that read and write persisted tables."""
