"""Aligned tokens against a plain version over whole texts, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
import tokenizers

from hrlake.llm import queries
from hrlake.llm.bpe import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "\n", "a", "x  y\n\n  z \t　 w\r\n", "été é ½ 日本 😀‍🚀 ﬁ", "a" * 3000, "<|endoftext|> <s> <0x0A> </s>",
         "a▁b", "▁", "\x00\x1c\x85 \x85b", "the the the", "the the the", ";\r\n };\r  x", "   lead", "trail   ", "trail ", "été ", "x\n ", "ǅ́  x   y",
         "a \n\n\n b\n", "\n\n x", "。。 ，，"]


def made_up_texts() -> list[tuple]:
    rnd = random.Random(4)
    parts = ["the", " and", "  ", "\n", "Wort", "é", "7", "!", " x", "'s", " ", "\t", "鱻", "\r", ". ", "\xa0"]
    return list(enumerate(TEXTS + ["".join(rnd.choices(parts, k=k)) for k in (3, 50, 50, 400, 400, 400, 20_000)]))


def expected(texts: list[tuple]) -> dict:
    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    byte = {c: b for b, c in enumerate(byte_characters())}
    groups, counts = {}, Counter()
    for i, text in texts:
        a = [(t, bytes(byte[c] for c in first.id_to_token(t))) for t in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(t, bytes([int(second.id_to_piece(t)[3:5], 16)]) if second.is_byte(t) else second.id_to_piece(t).replace("▁", " ").encode())
             for t in second.encode(text or "")]
        groups[i] = []
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(x for _, x in tokens) != whole for tokens in (a, b)):
            continue
        own, sizes = ([], []), [0, 0]
        tokens = [a[::-1], b[::-1]]
        while tokens[0] or tokens[1]:
            side = int(sizes[1] < sizes[0])
            t, x = tokens[side].pop()
            own[side].append(t)
            sizes[side] += len(x)
            if sizes[0] == sizes[1]:
                groups[i].append(own)
                counts[own[0][-1], own[1][-1]] += 1
                own = ([], [])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = {}
    for i, own in groups.items():
        links = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        found[i] = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
                    sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(text.encode()).hexdigest() if own else "")
    return found


def test_groups_links_and_counts_equal_those_of_whole_texts(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, n_a int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    want = expected(texts)
    assert {i: (dict(texts)[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert got.keys() == want.keys()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokens(spark, str(tmp_path)).collect() == []
