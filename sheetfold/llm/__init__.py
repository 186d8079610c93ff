"""Preparing text collections for language-model training: filters, near-duplicate removal, token counts, mixing."""
