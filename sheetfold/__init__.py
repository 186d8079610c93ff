"""sheetfold: consolidation of self-describing keyed sheets on Spark.

Datasets are tables whose header row names the value columns.  The library
checks each dataset, folds columns of one action family, re-keys rows
through a dictionary, averages per new key, packs categories into
fixed-position vectors, carries unmapped rows through, and merges staged
rows into keyed result tables, in batch or with Structured Streaming.
"""

from sheetfold.config import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]
