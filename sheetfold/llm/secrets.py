"""Finding credentials in texts: known forms, and stretches of characters too random for prose."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """A kind of secret: every match of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


FORMS = (
    Form("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
    Form("access", r"AKIA[A-Z0-9]{16,}"),
    Form("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """Runs of one set of characters, with the bits of entropy that mark a window of them as random.

    With ``digit``, the random part must hold one, which long words and names do not.
    """

    kind: str
    characters: str
    bits: float
    digit: bool = False


LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# In windows of 24, paths reach 4 bits, so runs with separators need 4.1.  Runs without any are rarely
# harmless, and their thresholds find 98% or more of random strings of 24 characters.
CLASSES = (
    CharacterClass("random_hex", "0123456789abcdefABCDEF", 3.0),
    CharacterClass("random_text", UPPER + LOWER + DIGITS + "+/=_-", 4.1),
    CharacterClass("random_mixed", UPPER + LOWER + DIGITS, 3.9, digit=True),
    CharacterClass("random_lower", LOWER + DIGITS, 3.5, digit=True),
    CharacterClass("random_upper", UPPER + DIGITS, 3.5, digit=True),
)
WINDOW = 24
# Strings that look random but are no secrets: counting sequences, alphabets, placeholders, content digests.
# Each excuses what it matches, up to the next separator on either side.
ALLOWED = (r"(?i)0123456789|abcdefghijkl", r"(?i)example|placeholder|changeme|your[_-]", r"^sha(1|256|384|512)-.*")

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _spans(text: Column, found: Column, pattern: str, rank: int, kind: str) -> Column:
    """Where the matches ``found`` lie, in code points, worked out from the text between them."""
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pieces = F.zip_with(between, found, lambda b, v: F.struct(F.char_length(b).alias("gap"), v.alias("value")))

    def add(spans: Column, piece: Column) -> Column:
        start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) + piece["gap"]
        end = start + F.char_length(piece["value"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value")
        )
        return F.concat(spans, F.array(span).cast(SPANS))

    none = F.array().cast(SPANS)
    return F.when(F.size(found) > 0, F.aggregate(pieces, none, add)).otherwise(none)


def _random_part(value: Column, characters: str, bits: float, window: int) -> Column:
    """From the first to the last window of ``value`` with ``bits`` of Shannon entropy, as ``first`` and ``last``.

    The entropy of a window is log2(w) - sum(c * log2(c)) / w over the counts c of its
    characters.  One step further, one character enters and one leaves, so two
    terms of the sum change and the rest is carried along.  Both are null if no window qualifies.
    """
    term = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    most = (math.log2(window) - bits) * window + 1e-9
    codes = F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.position(c, F.lit(characters))))
    steps = F.transform(
        F.slice(codes, 1, F.char_length(value)),
        lambda code, i: F.struct(
            (i + 1).alias("end"), code.alias("enters"), F.when(i >= window, F.get(codes, i - window)).otherwise(0).alias("leaves")
        ),
    )

    def slide(state: Column, step: Column) -> Column:
        enters, leaves, counts = step["enters"], step["leaves"], state["counts"]
        more, fewer = F.get(counts, enters), F.get(counts, leaves)
        change = F.get(term, more + 1) - F.get(term, more)
        change = change + F.when(leaves > 0, F.get(term, fewer - 1) - F.get(term, fewer)).otherwise(0.0)
        total = state["total"] + F.when(enters == leaves, 0.0).otherwise(change)
        hot = (step["end"] >= window) & (total <= most)
        return F.struct(
            F.transform(counts, lambda c, k: c + (k == enters).cast("int") - ((k == leaves) & (k > 0)).cast("int")).alias("counts"),
            total.alias("total"),
            F.coalesce(state["first"], F.when(hot, step["end"] - window)).alias("first"),
            F.when(hot, step["end"]).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(characters) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )
    return F.aggregate(steps, start, slide, lambda s: F.struct(s["first"], s["last"]))


def find_secrets(
    docs: DataFrame,
    forms: tuple[Form, ...] = FORMS,
    classes: tuple[CharacterClass, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
    window: int = WINDOW,
) -> DataFrame:
    """``docs`` with ``spans``, every secret of its whole ``text``, by start and then by kind as listed.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``rank`` (the
    kind's place in the list) and ``value``.  Each form gives its leftmost matches that
    do not overlap.  Each character class adds the random part of its runs, unless
    a form's or another class's span already covers the part.  What a pattern in ``allowed``
    excuses does not count as random, nor does anything in a run that is excused as a whole.

    A null or empty text has no spans; rows stay one to one, repeated rows too; an
    empty table stays empty.  A column of ``docs`` named ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    runs = {}
    for c in classes:
        members = "[" + "".join(re.escape(x) for x in c.characters) + "]"
        runs[c.kind] = rf"(?<!{members}){members}{{{window},}}"
    patterns = {f.kind: f.pattern for f in forms} | runs
    ranks = {kind: k for k, kind in enumerate(patterns)}
    places = {kind: f"_found_{k}" for kind, k in ranks.items()}

    found = docs.withColumns({places[kind]: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for kind, p in patterns.items()})
    spans = {kind: _spans(text, F.col(places[kind]), p, ranks[kind], kind) for kind, p in patterns.items()}

    def long_enough(f: Form) -> Column:
        group = lambda s: F.get(F.regexp_extract_all(s["value"], F.lit(f.pattern), F.lit(f.group)), F.lit(0))
        return F.filter(spans[f.kind], lambda s: F.char_length(group(s)) >= f.least)

    known = F.concat(F.array().cast(SPANS), *(long_enough(f) if f.least > 1 else spans[f.kind] for f in forms))

    excused = "|".join(f"[^/=_-]*(?:{a})[^/=_-]*" for a in allowed) or "(?!)"

    def random_without_excused(c: CharacterClass, s: Column) -> Column:
        # A stretch of one character keeps windows from joining what lay on either side.
        rest = F.regexp_replace(s["value"], excused, c.characters[0] * window)
        return F.when(s["value"].rlike(excused), _random_part(rest, c.characters, c.bits, window)["first"].isNotNull()).otherwise(True)

    def random_parts(c: CharacterClass) -> Column:
        def part(s: Column) -> Column:
            at = _random_part(s["value"], c.characters, c.bits, window)
            return F.transform(
                F.array(at),
                lambda p: F.struct(
                    (s["start"] + p["first"]).alias("start"),
                    s["rank"],
                    (s["start"] + p["last"]).alias("end"),
                    s["kind"],
                    F.substring(s["value"], p["first"] + 1, p["last"] - p["first"]).alias("value"),
                ),
            )[0]

        judged = F.filter(spans[c.kind], lambda s: random_without_excused(c, s))
        return F.filter(F.transform(judged, part), lambda s: s["start"].isNotNull() & (s["value"].rlike("[0-9]") if c.digit else F.lit(True)))

    def covers(o: Column, s: Column) -> Column:
        return (o["start"] <= s["start"]) & (o["end"] >= s["end"])

    def goes_before(o: Column, s: Column) -> Column:
        return covers(o, s) & (~covers(s, o) | (o["rank"] < s["rank"]))

    none = F.array().cast(SPANS)
    added = F.concat(none, *(random_parts(c) for c in classes))
    harmless = F.concat(none, *(F.filter(spans[c.kind], lambda s: F.regexp_replace(s["value"], excused, "") == "") for c in classes))
    found = found.withColumns({"_known": known, "_added": added, "_harmless": harmless})
    new = F.filter(
        "_added",
        lambda s: ~F.exists(F.concat("_known", "_harmless"), lambda k: covers(k, s)) & ~F.exists("_added", lambda o: goes_before(o, s)),
    )
    return found.withColumn("spans", F.array_sort(F.concat("_known", new))).drop(*places.values(), "_known", "_added", "_harmless")


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the text of every secret replaced by ``[secret]``; ``n_chars`` follows if there is one.

    Rows, columns and texts without secrets stay as they are.  Secrets that
    overlap are replaced together.
    """
    # The rows travel as one column, so that none of theirs can meet what the search adds.
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        more = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit("[secret]"))).otherwise(state["out"])
        return F.struct(more.alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate(
        "spans", start, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.char_length(F.col("text"))))
    )
    hit = F.size("spans") > 0
    found = found.select("row", hit.alias("hit"), F.when(hit, masked).otherwise(F.col("text")).alias("text"))
    values = {c: F.col("row").getField(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(F.col("hit"), F.char_length("text").cast("long")).otherwise(values["n_chars"])
    return found.select(*(values[c].alias(c) for c in docs.columns))
