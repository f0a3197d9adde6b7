"""Aligned tokenizers against plain encodings of whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from shelfspark.llm import alignment, pieces, tokens

TEXTS = [None, "", " ", "x", "  two  spaces \n and\n\n more ", "don't <|endoftext|> <s> stop", "Straße, é. 日本 語 ǅ 😀", "a ▁b",
         "\t tab  hard\x00 zero", "w" * 3000, "internationalisation of unbelievable considerations " * 3,
         "the quick brown fox. Jumps\nover the fox ", "the quick brown fox. Jumps\nover the fox "]


def plain_alignment(texts):
    """The same by whole texts, byte ranges and a count over all documents."""
    a_model = Tokenizer.from_file(tokens.tokenizer_file())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())
    letters = {letter: byte for byte, letter in tokens.byte_letters().items()}
    found, documents = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i)))
             for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, b_model.id_to_piece(i)) for i in b_model.encode(text or ""))]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(None)
            continue
        ranges = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            ranges.append([(i, end - len(x), end) for (i, x), end in zip(side, ends)])
        links = [(i, j) for i, start, end in ranges[0] for j, other, last in ranges[1] if start < last and other < end]
        common = [0, *sorted({r[2] for r in ranges[0]} & {r[2] for r in ranges[1]})]
        groups = ["|".join(",".join(str(i) for i, start, _ in side if low <= start < high) for side in ranges)
                  for low, high in zip(common, common[1:])]
        found.append((len(a), len(b), groups, links))
        documents.update(set(links))
    highest = Counter()
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(documents[x] == highest[x[0]] for x in f[3]), sum(documents[x] for x in f[3]),
        hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


def test_alignment_matches_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)  # so that the tree has several levels
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, keys string, branch int")
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(spark, docs.repartition(7)).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain_alignment(TEXTS)
    assert alignment.align_tokenizers(spark, docs.limit(0)).count() == 0
    assert [tuple(r) for r in alignment.align_tokenizers(spark, docs.limit(1)).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]


def test_given_documents_align_as_whole_texts(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").filter("length(text) < 3000").collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(
        spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [found[r["doc_id"]] for r in rows] == plain_alignment([r["text"] for r in rows])


def test_hash_is_minimal_and_perfect():
    for n in (0, 1, 5, 1000, 100_000):
        keys = np.random.default_rng(n).choice(2**32, n, replace=False).astype(np.uint32)
        numbers = alignment.PerfectHash(alignment.PerfectHash.build(keys))(keys)
        assert np.array_equal(np.sort(numbers), np.arange(n))
