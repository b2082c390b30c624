"""Structured Streaming jobs over arriving raw log files.

Arriving files land in a folder as line tables (``line_id, source_file,
received_at, value``), one file per arrival file. Every job keeps its
progress and state in a checkpoint folder, so a stopped job resumes where it
left off, and writes through sinks that are idempotent per micro-batch, so a
batch replayed after a failure leaves no duplicates.
"""
