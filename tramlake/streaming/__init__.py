"""Structured Streaming jobs that incrementally update stored tables as source rows arrive.

Calls and reports can arrive months late and must not be dropped, so no watermark could safely
evict Spark's operator state. Unbounded state is therefore stored in tables, and each micro-batch
reads and rewrites only the affected key ranges. Results do not depend on arrival order, batch
boundaries, restarts or input file layout.
"""
