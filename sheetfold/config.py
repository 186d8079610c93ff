"""Settings shared by every step of the consolidation.

The defaults describe solver strategy sheets: three header ids, three action
families recognised by the first three letters of a header label, six value
columns and the file endings an inbox accepts.  Every step takes a
``Settings`` so that another sheet convention is a matter of parameters.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Ids of the row that names the value columns; compared ignoring case.
    header_ids: tuple[str, ...] = ("Flop_hand", "Flop_Turn_hand", "Flop_Turn_River_hand")
    # Label prefix (case-sensitive) and the family label it folds into, in this order.
    families: tuple[tuple[str, str], ...] = (("RAI", "RAISE"), ("CAL", "CALL"), ("BET", "BET"))
    # Number of value columns valeur1 .. valeurN.
    width: int = 6
    key_column: str = "id"
    value_prefix: str = "valeur"
    # Separator between the slots of a packed vector, and between key and category.
    separator: str = "_"
    # Longest name the result key column holds.
    max_name_length: int = 255
    # Inbox file endings that hold datasets (case-sensitive).
    accepted_suffixes: tuple[str, ...] = (".mdb", ".accdb")
    # Also carry the input header row into the result when the dictionary lacks it.
    keep_source_header: bool = False
    # The first empty measure of a row blanks every later one.
    stop_at_null: bool = True
    # Treat an empty cell of a family column as 0 instead of rejecting the dataset.
    null_as_zero: bool = False
    # Smallest and largest rounded mean the result stores (16-bit integer).
    min_value: int = -32768
    max_value: int = 32767

    @property
    def value_columns(self) -> list[str]:
        return [f"{self.value_prefix}{i}" for i in range(1, self.width + 1)]

    @property
    def measure_columns(self) -> list[str]:
        return [f"m{i}" for i in range(1, self.width + 1)]

    @property
    def rounded_columns(self) -> list[str]:
        return [f"r{i}" for i in range(1, self.width + 1)]


DEFAULT = Settings()

# Verdict reasons, in the order they are tested; the first that holds is given.
PRE_CHECK_REASONS = ("null_key", "duplicate_key", "multiple_headers", "negative", "not_numeric")
ALL_REASONS = PRE_CHECK_REASONS + (
    "missing_header",
    "empty_header",
    "duplicate_label",
    "null_family_value",
    "overflow",
    "key_collision",
)
