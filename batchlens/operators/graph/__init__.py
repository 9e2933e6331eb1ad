"""Graph algorithms on ``(src, dst)`` edge tables, implemented with joins and aggregations.

Each iteration is materialized to scratch storage, so losing an executor requires recomputing at
most one iteration.
"""
