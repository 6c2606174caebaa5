"""Structured Streaming versions of the incremental jobs.

Every job reads its input as a file stream, keeps its progress (and any
state) in a checkpoint folder, and publishes through an idempotent sink, so
a restart after a stop neither loses nor repeats rows. Final results do not
depend on how the input is cut into batches.
"""
