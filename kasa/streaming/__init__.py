"""Structured Streaming jobs: receipt lines and workbooks processed as they arrive.

Progress lives in checkpoint folders, so a stopped job restarts where it left
off: file sources remember which files they consumed, stateful aggregates keep
their state, and every sink write is idempotent per micro-batch.
"""
