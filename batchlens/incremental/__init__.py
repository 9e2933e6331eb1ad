"""Persisted results that are updated incrementally, one input batch at a time.

Loads are idempotent per batch ID, interrupted loads are safe to retry, and late-arriving rows are
always accepted. Stores can be called directly by a scheduler or fed by a stream.
"""
