"""Structured Streaming jobs that update metrics incrementally as rows arrive.

The ``stream_*`` functions ingest new files from a ``landing`` folder. Without one they replay the warehouse's
history, which is also how a new output folder is backfilled.

Invoices can arrive months late and must still be counted, so no job sets a watermark. The calendar and dimensions are
read when a job is created. Use a new output folder when they change, or stored metrics will mix old and new versions.
"""
