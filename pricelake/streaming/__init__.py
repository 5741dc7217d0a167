"""Structured Streaming jobs.

Ticks can arrive years late and must not be dropped, so no job sets a watermark. Without one,
Spark's state store would grow without bound. The jobs therefore keep their state in their target
tables, and each table commits every micro-batch exactly once.
"""
