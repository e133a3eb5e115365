"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps the measurements and one bit
for each failed rule; policies are masks over the bits, so a new policy version or an
ablation reads the ledger and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from hrlake.llm.text import bind, count_of, words

#: Rule name -> does a document with these measurements fail it? The order fixes the bits.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "shouting": lambda m: 2 * m["n_shouts"] > m["n_words"],
}
#: Policy version -> the rules a document must pass.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def repeated_window_words(found: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            same = F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
            return F.array_sort(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))
        gaps = bind(bind(ranked, starts), lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)), lambda a, b: F.coalesce(F.least(b - a, F.lit(width)), F.lit(width))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap))
    hashes = F.transform(F.sequence(F.lit(0), F.size(found) - width),
                         lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(width))))
    return F.when(F.size(found) > width, bind(hashes, covered)).otherwise(F.lit(0).cast("long"))


def measure(text: Column) -> Column:
    """The measurements of one whole text as a struct of longs (NULL: those of an empty text)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def body(found: Column) -> Column:
        values = {
            "n_words": F.size(found), "word_chars": F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
            "n_symbols": count_of(text, "[#*$%&|<>]"), "n_lines": F.size(lines),
            "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": repeated_window_words(found), "n_shouts": count_of(text, "!"),
        }
        return F.struct(*(v.cast("long").alias(k) for k, v in values.items()))
    return bind(words(text), body)


def failures(measured: Column) -> Column:
    """One bit for each failed rule, in the order of RULES."""
    return reduce(Column.bitwiseOR, (F.when(rule(measured), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                                     for bit, rule in enumerate(RULES.values())))


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


def passes(failed: Column, policy: str) -> Column:
    """Does a document with these failure bits pass a policy?"""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def build_ledger(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, measured (struct) and failed (bits).

    Takes ``doc_id`` and ``text``; other columns are ignored and repeated rows stay.
    """
    return docs.select("doc_id", measure(F.col("text")).alias("measured")).select(
        "doc_id", "measured", failures(F.col("measured")).alias("failed"))


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that no other rule rejects.

    The ledger is first summed up by its bits, so one row for each combination is left.
    """
    seen = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    combined = ledger.groupBy(seen.alias("failed")).agg(F.count("*").alias("documents"))
    bits = F.explode(F.create_map(*(x for name in POLICIES[policy] for x in (F.lit(name), F.lit(mask((name,))).cast("long")))))
    return (combined.select("failed", "documents", bits.alias("rule", "bit"))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0)).alias("failing"),
                F.sum(F.when(F.col("failed") == F.col("bit"), F.col("documents")).otherwise(0)).alias("only_this_rule")))
