"""Column expressions shared by the parsers. All run in the JVM and return null on invalid input."""
