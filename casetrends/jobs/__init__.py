"""Batch jobs that write tables. All are idempotent and safe to rerun after an interruption."""
