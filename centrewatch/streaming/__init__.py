"""Continuous versions of the ingest, validation, volume and alert jobs.

Each job reads its input as a Structured Streaming file source, keeps its
state in Spark's state store or in idempotent per-micro-batch writes, and can
be stopped and restarted from its checkpoint folder without losing or
repeating output. The ``run`` functions drive a stream to the end of the
available input (``availableNow``) and return the final result, read back.
"""
