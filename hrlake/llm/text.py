"""Column expressions on whole texts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from hrlake.llm.words import WORD
from hrlake.session import ship_package


def in_python(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` on workers that have this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def words(text: Column) -> Column:
    """The words of a text in order (NULL: none)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of an ASCII character class a text holds."""
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, characters, ""))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where a lambda inside uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: Arrays longer than this are folded piece by piece.
PIECE = 256


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of non-negative integers, 0 combined with all elements before it.

    A fold copies its result for every element it adds. Here it copies one piece at most, and the
    list of finished pieces once a piece.
    """
    def fold(piece: Column, start: Column) -> Column:
        return F.aggregate(piece, F.struct(start.alias("at"), F.array().cast("array<int>").alias("done")), lambda state, x: F.struct(
            combine(state["at"], x).alias("at"), F.concat(state["done"], F.array(state["at"])).alias("done")))

    def add(state: Column, piece: Column) -> Column:
        return bind(fold(piece, state["at"]), lambda own: F.struct(
            own["at"].alias("at"), F.concat(state["done"], F.array(own["done"])).alias("done")))

    def whole(all_values: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(0), F.floor(F.size(all_values) / PIECE).cast("int")),
                             lambda i: F.slice(all_values, i * PIECE + 1, F.lit(PIECE)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("done"))
        return F.flatten(F.aggregate(pieces, start, add, lambda state: state["done"]))
    return bind(values, whole)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches with start and end (code points, end exclusive) and a group's text.

    The pieces between matches give the positions. Texts without a match cost one search.
    """
    found = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                  F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                                  F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")), lambda x: x["all"].isNotNull())

    def locate(found: Column) -> Column:
        sizes = F.transform(found, lambda x: F.char_length(x["gap"]) + F.char_length(x["all"]))
        return F.zip_with(found, running(sizes, lambda at, size: at + size), lambda x, at: F.struct(
            (at + F.char_length(x["gap"])).alias("start"),
            (at + F.char_length(x["gap"]) + F.char_length(x["all"])).alias("end"), x["value"].alias("value")))
    return F.when(text.rlike(pattern), bind(found, locate)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def span_list(spans: Column) -> Column:
    """Spans (structs with kind, start, end) as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span, or run of overlapping spans, replaced by a mark.

    ``spans`` are structs with start and end in code points, sorted by start.
    """
    # Four bytes a character, so that a cut does not count characters from the start of the text. Reading
    # them back skips a byte order mark, so each piece gets one in front.
    def cut(wide: Column, start: Column, end: Column) -> Column:
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), F.substring(wide, 4 * start + 1, 4 * (end - start))), "UTF-32")

    def hide(parts: Column) -> Column:
        found, wide = parts["spans"], parts["wide"]
        ends = F.transform(found, lambda s: s["end"])
        kept = F.zip_with(found, running(ends, F.greatest), lambda s, at: F.when(
            s["start"] >= at, F.concat(cut(wide, at, s["start"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(kept, ""), cut(wide, F.array_max(ends), F.char_length(text)))
    return bind(spans, lambda s: F.when(F.size(s) == 0, text).otherwise(
        bind(F.struct(s.alias("spans"), F.encode(text, "UTF-32").alias("wide")), hide)))
