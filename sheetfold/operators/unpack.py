"""Reading stored packed results back: one row per value, or the same values in another slot order.

A cell is packed when splitting it at every separator gives one part for
each line of the category list, and each part is empty or an integer that
the packing writes.  All other cells (labels, notes, single values) are
left alone.  The category list has as many lines as one cell has parts, so
it is read into the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.config import DEFAULT, Settings

# Empty, or 0 to 32767 without sign, spaces or leading zeros.
PACKED_PART = "(?:0|[1-9][0-9]{0,3}|[12][0-9]{4}|3[01][0-9]{3}|32[0-6][0-9]{2}|327[0-5][0-9]|3276[0-7])?"


def category_lines(categories: DataFrame) -> list[str | None]:
    """The categories in slot order, one per line; repeated ones stay."""
    return [r["category"] for r in categories.orderBy("slot", "category").collect()]


def _packed_parts(cell: Column, n_lines: int, settings: Settings) -> Column:
    """The parts of a packed cell; NULL for every other cell.

    One pattern for the whole cell tells, so that only packed cells are split.
    """
    if not n_lines:
        return F.lit(None).cast("array<string>")
    fits = cell.rlike(rf"\A{PACKED_PART}(?:{settings.separator}{PACKED_PART}){{{n_lines - 1}}}\z")
    return F.when(fits, F.split(cell, settings.separator, -1))


def _cells(stored: DataFrame, n_lines: int, settings: Settings) -> DataFrame:
    """One row per non-NULL value cell: source, id, measure (its column number), cell and parts."""
    cells = [F.struct(F.lit(k).alias("measure"), F.col(c).alias("cell")) for k, c in enumerate(settings.value_columns, 1)]
    rows = stored.select("source", settings.key_column, F.inline(F.array(*cells))).filter(F.col("cell").isNotNull())
    return rows.withColumn("parts", _packed_parts(F.col("cell"), n_lines, settings))


def unpack_results(
    stored: DataFrame, categories: DataFrame, settings: Settings = DEFAULT, places: list[int] | None = None
) -> DataFrame:
    """One row per non-empty part of a packed cell: source, id, measure, slot, category and value.

    The first part belongs to the lowest slot.  Nothing is shuffled.  With
    ``places``, counted from 0, only the parts there are taken out.
    """
    lines = categories.select("slot", "category").orderBy("slot", "category").collect()
    slots = F.from_json(F.lit("[" + ",".join(str(r["slot"]) for r in lines) + "]"), "array<int>")
    names = F.array(*(F.lit(r["category"]).cast("string") for r in lines))
    packed = _cells(stored, len(lines), settings).filter(F.col("parts").isNotNull())
    if places is None:
        values = packed.select("source", settings.key_column, "measure", F.posexplode("parts").alias("place", "part"))
    else:
        wanted = F.array(*map(F.lit, places)).cast("array<int>")
        values = packed.select("source", settings.key_column, "measure", "parts", F.explode(wanted).alias("place"))
        values = values.withColumn("part", F.get("parts", F.col("place")))
    return values.filter("part <> ''").select(
        "source",
        settings.key_column,
        "measure",
        F.get(slots, F.col("place")).alias("slot"),
        F.get(names, F.col("place")).alias("category"),
        F.col("part").cast("int").alias("value"),
    )


def unfit_cells(stored: DataFrame, categories: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cells that hold the separator but do not fit the category list: source, id, measure and cell."""
    cells = _cells(stored, categories.count(), settings)
    unfit = cells.filter(F.col("cell").contains(settings.separator) & F.col("parts").isNull())
    return unfit.select("source", settings.key_column, "measure", "cell")


def _moves(old: list[str | None], new: list[str | None]) -> list[int | None]:
    """For each new line the old line whose values it takes, None for a line without one.

    Of a category with several lines, the first old line goes to the first new one, and so on.
    """
    places: dict[str | None, list[int]] = {}
    for place, category in enumerate(old):
        places.setdefault(category, []).append(place)
    return [places[c].pop(0) if places.get(c) else None for c in new]


def relayout_results(stored: DataFrame, old: DataFrame, new: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The stored rows with every packed value moved from its place in the ``old`` category list to that in ``new``.

    Values of dropped categories vanish (``dropped_values`` lists them), new
    categories start empty, and all cells that are not packed stay as they are.
    """
    lines = category_lines(old)
    moves = F.array(*(F.lit(m).cast("int") for m in _moves(lines, category_lines(new))))

    # The parts are columns, as an expression within ``transform`` is computed again for every line.
    split = stored.select(
        "source", settings.key_column, *settings.value_columns,
        *(_packed_parts(F.col(c), len(lines), settings).alias(f"parts_{c}") for c in settings.value_columns),
    )

    def moved(name: str) -> Column:
        parts = F.col(f"parts_{name}")
        placed = F.transform(moves, lambda m: F.coalesce(F.get(parts, m), F.lit("")))
        return F.when(parts.isNotNull(), F.array_join(placed, settings.separator)).otherwise(F.col(name)).alias(name)

    return split.select("source", settings.key_column, *(moved(c) for c in settings.value_columns))


def dropped_values(stored: DataFrame, old: DataFrame, new: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The stored values that ``relayout_results`` loses, in the form of ``unpack_results``."""
    lines = category_lines(old)
    taken = set(_moves(lines, category_lines(new)))
    return unpack_results(stored, old, settings, [place for place in range(len(lines)) if place not in taken])


def write_relayout(stored: DataFrame, old: DataFrame, new: DataFrame, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the re-ordered table and its two reports to new folders in ``path``; return the table read back.

    ``dropped_values`` and ``unfit_cells`` are written first, so that they exist before anything uses the new table.
    """
    dropped_values(stored, old, new, settings).write.parquet(f"{path}/dropped_values")
    unfit_cells(stored, old, settings).write.parquet(f"{path}/unfit_cells")
    relayout_results(stored, old, new, settings).write.parquet(f"{path}/results")
    return stored.sparkSession.read.parquet(f"{path}/results")
