"""Structured Streaming jobs: visit-form changelog, invoice monthly totals and brief invalidation.

Every job checkpoints its progress; sinks write one folder per micro-batch id
(replaced when a batch is replayed after a restart), so a stop at any point
neither loses nor double-applies a write.  Readers fold the batch folders
into the current table.
"""
