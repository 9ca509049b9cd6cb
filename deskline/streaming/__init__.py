"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive days late and must not be dropped, so no job sets a watermark. Per-record and per-caller
state lives in time-partitioned tables, and each micro-batch reads only the partitions it affects. Spark's
state store would have to retain the full history, so it is used only for the wallboard's windows.
"""
