"""Structured Streaming jobs.

Late rows and files are never dropped, so each job converges to the result of its batch equivalent regardless of
arrival order. Spark replays the last micro-batch on restart, so every write is idempotent: it either stores
absolute values by key or detects the output of a previous attempt at the same batch.
"""
