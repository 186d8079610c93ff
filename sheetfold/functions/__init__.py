"""Column expressions used across the operators; all are built-in Spark SQL."""

from sheetfold.functions.cells import (
    NUMERIC_PATTERN,
    cell_number,
    ends_with_any,
    id_key,
    is_header_id,
    is_numeric_text,
    with_rounded_means,
)

__all__ = [
    "NUMERIC_PATTERN",
    "cell_number",
    "ends_with_any",
    "id_key",
    "is_header_id",
    "is_numeric_text",
    "with_rounded_means",
]
