"""Structured Streaming versions of the batch jobs.

No job sets a watermark, so late data is never dropped. State is kept in Spark's state store, and every sink is
idempotent, so replaying a micro-batch after a restart has no effect.
"""
