"""Spans of text that patterns match, with their places, as plain column expressions.

Places count code points from 0; ends are exclusive. Matches are the leftmost ones that
don't overlap, as Java's regular expressions find them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,before:string>"

# Matches folded at a time, so that long lists of matches aren't copied over and over.
FOLD = 500

# Characters before a match that are kept as its context.
CONTEXT = 24


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, pattern: str, likely: Column | None = None) -> Column:
    """All matches of a pattern as an array of (start, end, value, before).

    ``likely`` is a cheap test that holds for every text with a match. NULL texts have none.
    The pattern must not match an empty string.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("value"),
                         F.right(piece["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNull(), state["found"]).otherwise(
            F.concat(state["found"], F.array(found))).alias("found"))

    def part(state: Column, pieces: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("found"))
        return bind(F.aggregate(pieces, start, step), lambda new: F.struct(
            new["at"].alias("at"), F.concat(state["found"], F.array(new["found"])).alias("found")))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    parts = bind(pieces, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / FOLD).cast("int")),
        lambda k: F.slice(all_, k * FOLD + 1, FOLD)))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found"))
    spans = F.aggregate(parts, first, part, lambda state: F.flatten(state["found"]))
    return F.when(likely if likely is not None else text.rlike(pattern), spans).otherwise(none)


def name_spans(kinds: dict[str, Column]) -> Column:
    """Spans of several kinds as one array of (start, kind, end), by start and then kind as listed."""
    def numbered(spans: Column, number: int) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("number"), s["end"].alias("end")))

    ranked = F.concat(*(numbered(spans, number) for number, spans in enumerate(kinds.values())))
    names = F.array(*map(F.lit, kinds))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(
        s["start"].alias("start"), names[s["number"]].alias("kind"), s["end"].alias("end")))


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are one."""
    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["text"], F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                         F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] < state["at"], state["text"]).otherwise(fresh).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cleaned = F.aggregate(spans, start, step, lambda state: F.concat(
        state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)
