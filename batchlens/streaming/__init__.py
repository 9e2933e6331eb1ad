"""Structured Streaming over directories that continuously receive new files.

Late data must never be dropped, so no watermarks are used. Results that late data can update are
persisted in the :mod:`batchlens.incremental` stores instead of being held in executor memory.
"""
