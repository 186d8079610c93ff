"""Relational steps of the consolidation, each a function of DataFrames."""
