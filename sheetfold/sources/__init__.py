"""Readers and writers: stored tables, delivered files, delimited text, results."""
