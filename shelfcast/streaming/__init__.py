"""Structured Streaming jobs over incoming order lines.

Lines may arrive weeks late and must still be processed, so no job sets a watermark. State is either bounded
per product or kept in the output table itself. Each job stores its checkpoint next to its tables and
writes micro-batches idempotently by batch ID, so a restart neither loses nor duplicates lines.
"""
