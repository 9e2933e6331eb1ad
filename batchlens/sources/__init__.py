"""File I/O: readers, writers, scratch storage and tables persisted across runs."""
