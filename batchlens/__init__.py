"""Spark jobs that turn raw text files into reports, models and continuously updated tables."""

__version__ = "0.1.0"
