"""Packing, token files, shards and near duplicates against brute force and exact round trips."""

from __future__ import annotations

import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from shelfspark.llm import embeddings, packing, sharding, simhash, token_files, tokens

TEXTS = [None, "", "  ", "one", "a  b \n c\t", "don't <|endoftext|> stop<|endoftext|>.<|endoftext|>\nx", "Straße, é. 日本 語 ǅ", "w" * 5000,
         "the quick brown fox. Jumps\nover " * 900]


def components(n, linked):
    """Smallest member of each position's group, by plain search."""
    names = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if x == high else x for x in names]
    return names


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def plain_ids(text):
    return Tokenizer.from_file(tokens.tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_parts_give_the_ids_of_whole_texts():
    encode = tokens.PartEncoder(tokens.tokenizer_file(), known_parts=10)
    for text in TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain_ids(text)


def test_packing_places_every_piece(spark):
    docs = frame(spark, TEXTS * 3)
    packed = packing.pack(spark, packing.token_pieces(docs, tokens.tokenizer_file(), 256, with_ids=True), 256)
    rows = packed.collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        assert r["length"] == 256 or r["piece"] == 0
        whole[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS * 3):
        joined = b"".join(ids for _, ids in sorted(whole[i]))
        assert np.frombuffer(joined, "<u4").tolist() == plain_ids(text) + [0]
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert packing.packed_sequences(packed).count() == len(sequences)
    assert packing.pack_documents(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_best_two_fit_comes_close_to_the_least(seed):
    lengths = np.random.default_rng(seed).integers(1, 1000, 3000)
    sequence, _ = packing.best_two_fit(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) + 1


def test_rising_numbers_select_any_range():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        values = np.sort(rng.integers(0, 10 ** rng.integers(0, 12), rng.integers(0, 2000)))
        coded = token_files.RisingNumbers.from_bytes(token_files.RisingNumbers.encode(values).to_bytes())
        first = rng.integers(0, len(values) + 1)
        count = rng.integers(0, len(values) - first + 1)
        assert coded.select(first, count).tolist() == values[first:first + count].tolist()


def test_token_files_hold_all_documents_in_order(spark):
    ids = [None, 7, -3, 7, 2**60, 0, 5, 6, 9]
    docs = spark.createDataFrame(list(zip(ids, TEXTS)), "doc_id bigint, text string")
    files = token_files.write_token_files(spark, docs, tempfile.mkdtemp() + "/tokens", tokens.tokenizer_file())
    found = sorted(token_files.read_token_files(files, documents_at_once=2).collect(), key=lambda r: r["start"])
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, TEXTS[i] or ""))
    start = 0
    for r, i in zip(found, order, strict=True):
        expected = np.array(plain_ids(TEXTS[i]) + [2], dtype="<u4")
        assert tuple(r) == (ids[i], start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    nothing = token_files.write_token_files(spark, docs.limit(0), tempfile.mkdtemp(), tokens.tokenizer_file())
    assert token_files.read_token_files(nothing).count() == 0


def test_shards_fit_their_limit_and_split_only_when_needed(spark):
    rows = [(i if i % 3 else 1, "x" * (i % 90)) for i in range(900)] + [(None, None), (5, "y" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sharding.assign_shards(spark, docs, ["doc_id"], limit=2000).collect()
    assert len(found) == len(rows)
    sizes, counts = defaultdict(int), defaultdict(int)
    for r in found:
        for depth in range(len(r["shard"]) + 1):
            sizes[r["shard"][:depth]] += r["bytes"]
        counts[r["shard"]] += 1
    for shard, n in counts.items():
        assert sizes[shard] <= 2000 or n == 1
        assert not shard or shard[-1] == "." or shard[-2:-1] == "." or sizes[shard[:-1]] > 2000
    assert {r["shard"] for r in sharding.assign_shards(spark, docs, ["doc_id"]).collect()} == {""}
    assert sharding.assign_shards(spark, docs.limit(0), ["doc_id"]).count() == 0


def test_nested_values_count_towards_shards(spark):
    rows = [(i, [0.5] * 100, ["ab", None, "c"], (1, "xyz"), {"k": "vw"}, "x") for i in range(40)] + [(99, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "bytes bigint, v array<double>, t array<string>, s struct<a:int,b:string>, m map<string,string>, shard string")
    found = sharding.assign_shards(spark, docs, ["bytes", "shard"], limit=2000)
    assert found.columns == ["bytes", "shard", "bytes_", "shard_"]
    sizes = defaultdict(int)
    for r in found.collect():
        assert r["bytes_"] == (8 if r["bytes"] == 99 else 8 + 800 + 3 + 11 + 3 + 1)
        sizes[r["shard_"]] += r["bytes_"]
    assert len(sizes) > 10 and max(sizes.values()) <= 2000


def plain_fingerprint(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 60)  # so that a small corpus fills several shards,
    monkeypatch.setattr(simhash, "BLOCK_VISITORS", 50)  # which are visited in several blocks
    rng = np.random.default_rng(4)
    words = [f"W{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(220)]
    texts += [t + " " + w for t in texts[:60] for w in words[:2]] + TEXTS + texts[:20]
    prints = [plain_fingerprint(t, 4) for t in texts]
    expected = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(spark, frame(spark, texts)).collect()}
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    kept = simhash.drop_near_duplicates(spark, frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))


def test_links_within_a_radius_are_exact(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 2**20, 500, dtype=np.uint64))
    everyone = np.ones(len(values), dtype=bool)
    expected = components(len(values), lambda i, j: int(values[i] ^ values[j]).bit_count() <= 2)
    assert simhash.link_within(values, everyone, everyone, 2).tolist() == expected


def test_one_row_of_each_group_is_left(spark):
    one, other = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(4, one), (5, one), (5, other), (6, other), (7, "c"), (7, "c"), (None, one), (None, "d"), (None, "d"), (8, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, a int, root string")
    kept = simhash.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(4, one), (5, other), (7, "c"), (None, "d"), (8, None)])
    assert simhash.drop_near_duplicates(spark, docs.limit(0)).count() == 0
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0
    assert simhash.near_duplicates(spark, docs).count() == len(rows)


@pytest.mark.parametrize("number", ["double", "float"])
def test_embeddings_link_as_brute_force_does(spark, monkeypatch, number):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 20)  # so that buckets are cut into blocks
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 16))
    vectors = [*base, *(base[:90] + rng.normal(scale=0.08, size=(90, 16))), *base[:20], *[base[0]] * 30]
    rows = [(i, [float(x) for x in v], i % 2 if i < 150 else (i - 150) % 2 if i < 240 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0),
           (904, rows[0][1], None), (None, rows[0][1], 0), (905, [1.0, 2.0], 0), (906, [2.0, 4.0], 0)]
    found = {r["vec_id"]: r for r in embeddings.near_vectors(spark, spark.createDataFrame(
        rows + odd, f"vec_id bigint, embedding array<{number}>, label int")).collect()}
    assert len(found) == len(rows) + len(odd)
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    links = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.95 * linked.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))
    assert found[905]["n_links"] == 1 and found[906]["component_id"] == 905


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= left, name
        docs, left = kept, kept.count()
    assert corpus_pipeline.pack_sequences(spark, docs, sf0001).count() >= left
