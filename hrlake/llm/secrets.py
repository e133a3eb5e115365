"""Secret scan: known credential formats, and strings that pass a battery of randomness tests.

For strings of unknown format the null hypothesis is an ordinary name or code. Three tests
speak against it, each scaled to the encoding that the characters suggest: evenly used
characters (chi-squared), frequent changes between digits, lower and upper case (runs), and
few neighbouring characters that follow each other in order (serial correlation). Strings of
letters alone are tested for few changes between vowels and consonants instead of the last,
and those of one class of characters have no runs test. The
threshold is set for each length class over the whole corpus so that the expected share of
false findings stays below a limit (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from hrlake.llm.text import bind, matches, redact

#: Kind -> pattern, group whose length counts, least length.
FORMATS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*FORMATS, RANDOM)
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Encoding -> (what its strings look like, number of characters, chance of a class change between neighbours).
#: A chance of 0 means that there is one class only.
ENCODINGS = {"digits": (r"^[0-9]+$", 10, 0.0), "one case": (r"^([a-z]+|[A-Z]+)$", 26, 0.0), "letters": (r"^[A-Za-z]+$", 52, 0.50),
             "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.47), "base32": (r"^([A-Z2-7]+|[a-z2-7]+)$", 32, 0.30),
             "base36": (r"^([A-Z0-9]+|[a-z0-9]+)$", 36, 0.40), "base64": ("", 64, 0.60)}
FALSE_FINDINGS = 0.001
_STEPS = 10  # z scores are counted in tenths


def length_class(value: Column) -> Column:
    """0 for 20 to 31 characters, 1 for 32 to 63, 2 for 64 and more."""
    return F.when(F.char_length(value) < 32, 0).when(F.char_length(value) < 64, 1).otherwise(2)


def randomness(value: Column) -> Column:
    """Combined z score of the three tests; high for random strings."""
    def by_encoding(k: int) -> Column:
        names = list(ENCODINGS.values())
        column = F.lit(names[-1][k])
        for entry in names[-2::-1]:
            column = F.when(value.rlike(entry[0]), entry[k]).otherwise(column)
        return column

    def body(parts: Column) -> Column:
        chars, size, change = parts["chars"], parts["size"].cast("double"), parts["change"]
        n = F.size(chars)
        pairs = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + bind(
            n - F.char_length(F.replace(value, c, F.lit(""))), lambda k: k * (k - 1) / 2))
        # Ordinary strings use a few characters far more than others: twice the equal pairs of an even use.
        expected = n * (n - 1) / size
        even = (expected - pairs) / F.sqrt(expected)
        classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[a-z]", "l"), "[A-Z]", "U")
        changes = F.char_length(F.regexp_replace(classes, r"(.)\1+", "$1")) - 1
        usual = change / 3
        mixed = (changes - usual * (n - 1)) / F.sqrt(usual * (1 - usual) * (n - 1))
        codes = F.zip_with(chars, F.slice(chars, 2, n), lambda a, b: F.when(F.abs(F.ascii(a) - F.ascii(b)) <= 1, 1))
        steps = F.size(F.filter(codes, lambda x: x.isNotNull()))
        serial = (0.4 * (n - 1) - steps) / F.sqrt(0.24 * (n - 1))
        # About two in three neighbours in ordinary words are a vowel and a consonant, in random letters one in three.
        sounds = F.regexp_replace(F.regexp_replace(value, "[AEIOUYaeiouy]", "0"), "[A-Za-z]", "1")
        turns = F.char_length(F.regexp_replace(sounds, r"(.)\1+", "$1")) - 1
        unspoken = (0.65 * (n - 1) - turns) / F.sqrt(0.65 * 0.35 * (n - 1))
        order = F.when(value.rlike("^[A-Za-z]+$"), unspoken).otherwise(F.least(serial, F.lit(3.0)))
        return F.when(change > 0, (even + mixed + order) / math.sqrt(3)).otherwise((even + order) / math.sqrt(2))
    parts = F.struct(F.split(value, "").alias("chars"), by_encoding(1).alias("size"), by_encoding(2).alias("change"))
    return bind(parts, body)


def tail(z: float) -> float:
    """Chance that a standard normal variable exceeds z."""
    return math.erfc(z / math.sqrt(2)) / 2


class SecretScan(NamedTuple):
    """Least z score of a finding for each length class."""

    thresholds: tuple[float, ...]

    def spans(self, text: Column) -> Column:
        """All spans of a text as structs (start, rank, end, kind), sorted by start, then kind as in KINDS."""
        text = F.coalesce(text, F.lit(""))
        found = []
        for rank, kind in enumerate(KINDS):
            pattern, group, least = FORMATS.get(kind, (CANDIDATE, 0, 20))
            hits = F.filter(matches(text, pattern, group), lambda s: F.char_length(s["value"]) >= least)
            if kind == RANDOM:
                limit = F.array(*map(F.lit, self.thresholds))
                hits = F.filter(hits, lambda s: randomness(s["value"]) >= F.get(limit, length_class(s["value"])))
            found.append(F.transform(hits, lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))))
        return F.array_sort(F.concat(*found))

    def redact(self, text: Column, mark: str = "[SECRET]") -> Column:
        """The text with every span, or run of overlapping spans, replaced by a mark."""
        return redact(text, self.spans(text), mark)

    def redact_documents(self, docs: DataFrame) -> DataFrame:
        """All columns, with secrets hidden in ``text`` and ``n_chars``, if there, brought up to date."""
        hidden = docs.withColumn("text", self.redact(F.col("text")))
        return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def fit_secret_scan(docs: DataFrame, false_findings: float = FALSE_FINDINGS) -> SecretScan:
    """Set the thresholds from the z scores of all candidate strings of the column ``text``.

    Only counts for each length class and tenth of a z score reach the driver. A class without
    findings gets an infinite threshold.
    """
    scores = (docs.where(F.col("text").rlike(CANDIDATE))
              .select(F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("value"))
              .select(length_class(F.col("value")).alias("length"), randomness(F.col("value")).alias("z")))
    # Beyond 40 every chance is 0 in double precision, which bounds the number of cells.
    cells = scores.groupBy("length", F.floor(F.least(F.greatest("z", F.lit(-40.0)), F.lit(40.0)) * _STEPS).alias("z")).count().collect()
    thresholds = []
    for length in range(3):
        own = sorted(((r["z"] / _STEPS, r["count"]) for r in cells if r["length"] == length), reverse=True)
        total, above, least = sum(n for _, n in own), 0, math.inf
        for z, n in own:
            above += n
            if total * tail(z) <= false_findings * above:
                least = z
        thresholds.append(least)
    return SecretScan(tuple(thresholds))
