"""Structured Streaming jobs that maintain output tables incrementally.

Rows can arrive months late and must still be processed, so the jobs use no watermarks and never
drop late data. Redelivered rows are deduplicated using keyed state on disk, and each micro-batch
updates only the affected parts of the output tables.
"""
