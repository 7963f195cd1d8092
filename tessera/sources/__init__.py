"""Reading and writing: line-numbered text, validating parsers, CSV readers, writers, catalog tables."""
