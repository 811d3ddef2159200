"""Structured Streaming versions of the counting jobs.

Running totals live in Spark's state store under the query's checkpoint
folder, so a stopped query resumes from its last committed batch without
losing or double-counting a line. Sinks are written idempotently per batch
id, so a replayed batch overwrites what it wrote before.
"""
