"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, because corrections may arrive months late and must still be applied. Every
sink is idempotent under micro-batch replay, so a restart neither loses nor duplicates data.
"""
