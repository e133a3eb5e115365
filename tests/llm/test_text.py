"""Spans in texts against Python's own search, and the time that they take."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from hrlake.llm.text import matches, redact, running


def made_up_codes(n: int) -> str:
    """Random runs of digits (made up) between words with characters of one to four bytes."""
    rnd = random.Random(n)
    return "".join(rnd.choice(("a ", "é", "😀 ", "﻿", "漢字", "\n")) + str(rnd.randrange(10 ** 6)) for _ in range(n))


def test_matches_and_redaction_equal_a_plain_search(spark):
    texts = [None, "", "no digits", "7", "﻿12﻿", *map(made_up_codes, (1, 255, 256, 257, 1000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    spans = matches(F.col("text"), r"([0-9])[0-9]*", 1)
    for row in docs.select("text", spans.alias("spans"), redact(F.col("text"), F.coalesce(spans, F.array()), "#").alias("hidden")).collect():
        found = [(m.start(), m.end(), m[1]) for m in re.finditer("([0-9])[0-9]*", row["text"] or "")]
        assert [tuple(s) for s in row["spans"] or []] == found
        assert row["hidden"] == (None if row["text"] is None else re.sub("[0-9]+", "#", row["text"]))


def test_overlapping_spans_get_one_mark(spark):
    spans = F.array(*(F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in ((1, 8), (2, 4), (5, 9), (9, 10), (12, 13))))
    got = spark.range(1).select(redact(F.lit("0123456789abcdef"), spans, "#").alias("t")).first()["t"]
    assert got == "0##ab#def"


def test_running_values_across_pieces(spark):
    rnd = random.Random(1)
    for n in (0, 1, 256, 700):
        values = [rnd.randrange(100) for _ in range(n)]
        row = spark.createDataFrame([(values,)], "v array<int>").select(
            running(F.col("v"), lambda a, b: a + b).alias("sums"), running(F.col("v"), F.greatest).alias("most")).first()
        assert row["sums"] == [sum(values[:i]) for i in range(n)]
        assert row["most"] == [max([0, *values[:i]]) for i in range(n)]
