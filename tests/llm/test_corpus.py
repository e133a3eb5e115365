"""Corpus operators against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hrlake.llm import bpe, class_model, mixing, near_copies, phrases, private, quality, repeats, rules, secrets

SCHEMA = "doc_id long, text string, source string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple]:
    """Random words with near copies, shared passages, runs of one word, NULLs and empty texts."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [[rnd.choice(words) for _ in range(rnd.choice((3, 20, 120, 400)))] for _ in range(40)]
    for own in base[:20]:
        copy = list(own)
        for _ in range(rnd.randrange(4)):
            copy[rnd.randrange(len(copy))] = "edited"
        base.append(copy)
    base += [base[0][:5] + base[3] + base[1], ["a"] * 40, ["b"] + ["a"] * 20 + ["c"], ["x"] * 13]
    rows = [(i, " ".join(w), f"s{i % 3}" if i % 7 else None, 0.5) for i, w in enumerate(base)]
    return rows + [(900, None, "s1", None), (901, "", None, None), (902, " \n\t", "s2", None), (903, "é" * 5000, "s1", 1.0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in made_up_texts()}


def test_near_copies_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.group_near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_no_link_is_lost_in_a_large_group(spark, monkeypatch):
    """Copies around the least similarity: many have only a few links among all that share their blocks."""
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(300):
        copy = list(base)
        for k in rnd.sample(range(120), rnd.choice((1, 2, 3, 3, 4))):
            copy[k] = f"edit{rnd.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for _, t in rows]
    links = [(a, b) for a in range(300) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = list(range(300)), None
    while group != before:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 1 < len(set(group)) < 300
    monkeypatch.setattr(near_copies, "PIECE", 70)
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_short_near_copies_are_linked(spark):
    """Pairs of texts cut from one run of words: all sizes up to 20 shingles, on both sides of the limit."""
    rows, linked = [], []
    for left in range(4):
        for right in range(max(1, left), 8 - left):
            for common in range(1, 21 - right):
                run = [f"w{len(rows)}x{k}" for k in range(left + common + right + 4)]
                rows += [(len(rows), " ".join(run[:left + common + 4])), (len(rows) + 1, " ".join(run[left:]))]
                linked.append(100 * common >= 75 * (left + common + right))
    got = {r["doc_id"]: r["component_id"] for r in near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[2 * k + 1] == 2 * k for k in range(len(linked))] == linked


def test_repeated_passages_match_brute_force(docs, texts):
    words, first = {i: WORD.findall(t) for i, t in texts.items()}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    for r in repeats.remove_repeats(docs).collect():
        own = words[r["doc_id"]]
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < r["doc_id"] for j in range(13)}
        assert (r["n_words"], r["n_removed"], r["kept"]) == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))


def test_mix_follows_its_schedule_over_training(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'early', 'late') AS source", "repeat('word ', 10) AS text")
    plan = mixing.mix_sources(docs, weights=(1, 1), share=0.9, repeats=1, drifts=(-0.9, 0.9)).collect()
    first = [r["positions"][0] if r["positions"] else 2 for r in plan]
    assert len(plan) == 4000 and first == sorted(first) and first[-1] == 2
    used = [r["doc_id"] % 2 for r in plan if r["copies"]]
    tenth = len(used) // 10
    assert [round(sum(part) / tenth, 1) for part in (used[:tenth], used[-tenth:])] == [0.1, 0.9]


def test_mix_meets_its_targets_and_repeats(docs):
    plan = mixing.mix_sources(docs).collect()
    assert len(plan) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in plan)
    targets = {r["source_size"]: r["target"] for r in plan}
    assert abs(sum(targets.values()) - 1.5 * sum(targets)) < 1e-6 * sum(targets)
    largest = max(r["size"] for r in plan)
    for size, target in targets.items():
        assert abs(sum(r["taken"] for r in plan if r["source_size"] == size) - target) <= largest / 2 + 1
    assert sorted(plan) == sorted(mixing.mix_sources(docs).collect())
    assert mixing.curriculum(docs).columns == docs.columns


def test_encoding_equals_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = tokenizers.Tokenizer.from_file(path), bpe.Encoder(path)
    for text in (*texts.values(), "It's <|endoftext|> ΑΣ İ é\x1c 123 😀!!", "h" * 999):
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(own.encode(text)) == ids and own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_rules_and_ablations(spark):
    text = "a b c a b c\n\na b c a b c\n# # d"
    ledger = rules.build_ledger(spark.createDataFrame([(1, text, None, None), (2, None, None, None)], SCHEMA))
    m = {r["doc_id"]: r["measured"] for r in ledger.collect()}
    assert (m[1]["n_words"], m[1]["n_dup_lines"], m[1]["n_symbols"], m[1]["n_repeat_words"]) == (15, 1, 2, 12)
    assert m[2]["n_words"] == 0
    assert {r["rule"]: r["failing"] for r in rules.ablations(ledger, "base").collect()} == {"few_words": 2, "repeated_windows": 1}


def test_secrets_and_private_data_are_found(spark):
    # Made up: neither the token, the address nor the numbers belong to anyone.
    text = 'é token = "9f86d081884c7d659a2feaa0c55ad015" or ann@mail.example.org, +1 (555) 555-0100, 10.0.0.1'
    docs = spark.createDataFrame([(1, text, None, None), (2, None, None, None)], SCHEMA)
    hidden = {r["doc_id"]: r["text"] for r in secrets.fit_secret_scan(docs).redact_documents(docs).collect()}
    assert hidden[1].startswith('é [SECRET]" or ann') and hidden[2] in (None, "")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in private.find_private(docs, private.fit_detector(docs)).collect()}
    assert found == {1: ["email", "phone", "ip"], 2: []}


def test_random_letters_without_digits_are_found(spark):
    """Made up: random letters among long names of ordinary words."""
    rnd = random.Random(11)
    words = "get user name list from order table with total value and send mail after last update of main record".split()
    names = ["".join(rnd.choice((w, w.title())) for w in rnd.sample(words, 7)) for _ in range(300)]
    names += ["".join(rnd.sample(words, 7)) for _ in range(300)] + ["-" * 30, "z" * 50]
    letters = "abcdefghijklmnopqrstuvwxyz"
    keys = ["".join(rnd.choices(sort, k=n)) for sort, n in ((letters, 40), (letters.upper(), 40), (letters + letters.upper(), 40))
            for _ in range(5)]
    docs = spark.createDataFrame([(i, f"see {t} here", None, None) for i, t in enumerate(names + keys)], SCHEMA)
    hidden = {r["doc_id"] for r in secrets.fit_secret_scan(docs).redact_documents(docs).collect() if "[SECRET]" in r["text"]}
    assert not hidden & set(range(len(names)))
    assert len(hidden) >= 0.8 * len(keys)


def numbers_in_text(full: int, others: int) -> list[tuple]:
    """Made up: phone numbers of the range kept for fiction, in full and national form, and order codes."""
    rnd = random.Random(7)
    tail = lambda: f"555-{rnd.randrange(100, 200):04}"
    rows = [f"write or ring +1 ({rnd.randrange(200, 999)}) {tail()} today" for _ in range(full)]
    rows += [f"order {rnd.randrange(10**10, 10**11)} of 2024-03-{rnd.randrange(10, 29)} came" for _ in range(others)]
    rows += [f"write or ring (555) {tail()} today" for _ in range(20)] + [f"or ring 555-{tail()} today" for _ in range(20)]
    return [(i, t, None, None) for i, t in enumerate(rows)]


def assert_national_numbers_are_found(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["spans"] for r in private.find_private(docs, private.fit_detector(docs, **options)).collect()}
    for i, text, *_ in rows:
        number = re.search(r"(\+1 )?(\(\d+\) |555-)555-\d+", text)
        assert [(s["start"], s["end"]) for s in found[i]] == ([number.span()] if number else []), text


def test_national_phone_numbers_are_found(spark):
    assert_national_numbers_are_found(spark, numbers_in_text(100, 200))


def test_rare_full_formats_still_teach(spark):
    assert_national_numbers_are_found(spark, numbers_in_text(25, 3000), documents=50)


def test_scores_fingerprints_and_quality_cover_odd_rows(spark, docs):
    n = docs.count()
    scored = class_model.score_documents(docs, docs).collect()
    assert len(scored) == n and all(r["n_known"] == r["n_tokens"] and r["score"] <= 0 for r in scored)
    compared = phrases.compare_neighbours(docs).collect()
    assert len(compared) == n and all(0 <= r["near_edited"] <= 1 for r in compared)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id long, quality int")
    scores = docs.select(quality.fit_quality(docs, labels).score(docs["text"]).alias("s")).collect()
    assert len(scores) == n and all(0 <= r["s"] <= 1 for r in scores)


@pytest.mark.parametrize("most", [class_model.TABLE_WORDS, 700])
def test_every_word_has_a_class_by_its_use(spark, most):
    """1,800 words of one length and two kinds in turn, most of them neither exchanged one by one nor, at 700, in the table."""
    rnd = random.Random(3)
    rows = [(i, " ".join(f"{'ab'[j % 2]}{rnd.randrange(900):03}" for j in range(40))) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    scored = class_model.score_documents(texts, texts, most).collect()
    assert all(r["n_known"] == r["n_tokens"] for r in scored)
    # Knowing the kind of the next word halves the choice: log10(2) = 0.3 a word.
    assert sum(r["score"] - r["base_score"] for r in scored) > 0.3 * sum(r["n_tokens"] for r in scored)


def test_class_scores_equal_plain_python(spark, docs, texts):
    training = docs.where("doc_id % 3 > 0")
    model = class_model.fit_classes(training, class_model.count_tokens(training), 20)
    table = model.table
    known = {int(t): (c, g) for t, c, g in zip(table.tokens.view("int64"), table.counts, table.groups)}
    assert len(known) < 30
    known |= {r["token"]: (r["c"], r["class"]) for r in model.words.collect()}

    def steps(text: str) -> list[tuple]:
        tokens, _, length = class_model.with_ends(class_model.hash_words(pa.array([text]), lower=True))
        found = [known.get(int(t), (0, table.pools[n])) for t, n in zip(tokens.view("int64"), length)]
        return [(before, c, group) for before, (c, group) in zip([table.pools[0]] + [g for _, g in found], found)]

    pairs, sizes = np.zeros_like(model.moves), np.full(len(model.share), 0.5)
    for text in (t for i, t in texts.items() if i % 3):
        for before, _, group in steps(text):
            pairs[before, group] += 1
    for c, group in known.values():
        sizes[group] += c + 0.5
    assert np.allclose(model.moves, class_model.log_moves(pairs)) and np.allclose(model.share, np.log10(sizes))
    for r in class_model.score_documents(docs, training, 20).collect():
        expected = sum(np.log10(c + 0.5) + model.moves[before, group] - model.share[group] for before, c, group in steps(texts[r["doc_id"]]))
        assert r["score"] == pytest.approx(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (near_copies.group_near_copies(none), repeats.remove_repeats(none), mixing.mix_sources(none),
                   phrases.compare_neighbours(none), class_model.score_documents(none, none), rules.build_ledger(none)):
        assert result.count() == 0
