"""Whole runs composed from the operators, and join and ordering helpers."""
