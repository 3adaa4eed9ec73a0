"""Structured Streaming jobs over arriving fixes and detections.

Every job keeps its progress in a checkpoint folder and writes each micro-batch
idempotently (a file sink, or partitions keyed by the batch id that are overwritten on
replay), so a stopped query restarted from its checkpoint neither loses nor repeats rows.
"""
