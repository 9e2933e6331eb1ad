"""Parsers that convert raw lines or loosely typed rows into validated, typed records."""
