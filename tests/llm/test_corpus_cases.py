"""Corpus operators on odd and extreme rows, each against a plain computation."""

from __future__ import annotations

import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import block_search, bpe, line_dedup, packing, quality, sharding, toxicity, warc_archive
from logweave.llm.text_arrays import split_words, text_bytes
from logweave.llm.training import SparseRows

DOCUMENT = "doc_id long, text string"
PAGE = "page_id long, url string, html string"


def _directory(rows: list[tuple[int, int]], limit: int, depth: int = 0, prefix: int = 0) -> list[tuple[int, int, int]]:
    """Split a bucket on one more bit of the hash for as long as it holds too much."""
    held = sum(size for _, size in rows)
    if held <= limit or depth == sharding.HASH_BITS:
        return [(depth, prefix, held)] if rows else []
    halves: dict[int, list] = {0: [], 1: []}
    for key, size in rows:
        halves[key >> (sharding.HASH_BITS - depth - 1) & 1].append((key, size))
    return [bucket for bit, half in halves.items() for bucket in _directory(half, limit, depth + 1, 2 * prefix + bit)]


def test_only_full_buckets_split(spark):
    rng = random.Random(8)
    rows = [(rng.getrandbits(60), rng.randint(0, 90)) for _ in range(800)]
    rows += [(rng.getrandbits(20), 50) for _ in range(60)]  # share their first 40 bits
    got = sharding.bucket_directory(spark.createDataFrame(rows, "hash long, bytes long"), 2000)
    assert sorted((r.depth, r.prefix, r.shard_bytes) for r in got.collect()) == sorted(_directory(rows, 2000))


def test_shards_hold_whole_rows(spark, scratch):
    rows = [(i, "text " * (i % 300)) for i in range(900)] + [(None, None), (5, "again"), (901, "long " * 9000)]
    assigned = sharding.assign_shards(spark.createDataFrame(rows, DOCUMENT), "doc_id", F.octet_length("text"), 20_000)
    sharding.write_shards(assigned, f"{scratch}/shards")
    got = sharding.read_shards(spark, f"{scratch}/shards", assigned.schema).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(rows, key=str)
    held: dict[int, int] = {}
    for r in got:
        held[r.shard_id] = held.get(r.shard_id, 0) + r.bytes
    assert len(held) > 20 and all(held[r.shard_id] == r.shard_bytes for r in got)
    assert sum(size > 20_000 for size in held.values()) == 1


def test_archived_urls_return_as_they_were(spark, scratch):
    # addresses that imitate header lines, made up for the test
    urls = ["http://a/ WARC-Refers-To: <urn:page:77>", "http://a/\x85WARC-Type: revisit", "http://a/>b", "", None, "a\r\nWARC-Refers-To: <urn:page:7>"]
    pages = spark.createDataFrame([(i, url, f"page {i}") for i, url in enumerate(urls)], PAGE)
    warc_archive.write_archive(pages, f"{scratch}/archive")
    records = warc_archive.read_records(spark, f"{scratch}/archive")
    assert {r.page_id: (r.url, r.record_type, r.refers_to) for r in records.collect()} == {i: (url, "response", None) for i, url in enumerate(urls)}
    warc_archive.export_warc(records.where("page_id = 2"), f"{scratch}/warc")
    exported = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{scratch}/warc").collect())
    assert exported.startswith(b"WARC/1.1\r\n") and b"Content-Length: 6\r\n\r\npage 2\r\n\r\n" in exported


def test_empty_tables_give_no_rows(spark, scratch):
    warc_archive.write_archive(spark.createDataFrame([], PAGE), f"{scratch}/archive")
    assert warc_archive.read_records(spark, f"{scratch}/archive").count() == 0
    assert bpe.token_digests(spark.createDataFrame([], DOCUMENT), bpe.vocabulary_file("byte_bpe_50k.json")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert block_search.top_vectors(vectors, vectors).count() == 0


def test_large_components_score_exactly(spark):
    limit = 2**63
    rows = [(0, [3_000_000.0, 1.5, -2.0]), (1, [2_097_152.0, -1.0]), (2, [2.0**40, 2.0**40, 1.0]), (3, [2.0**45, 0.25, 0.0]), (4, [-(2.0**50), 1.0, 7.0]),
            (5, [1e300]), (6, [-0.0004, 0.5]), (7, [])]
    whole = {i: [int(np.floor(x * 1024)) for x in v] + [0] * (3 - len(v)) for i, v in rows}

    def score(a: int, b: int) -> int:
        return min(max(sum(x * y for x, y in zip(whole[a], whole[b])), -limit), limit - 1)

    frame = spark.createDataFrame(rows + [(8, [float("inf")])], "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in block_search.top_vectors(frame, frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: sorted(((i, score(q, i)) for i in whole if i != q), key=lambda x: (-x[1], x[0])) for q in whole}


def test_cutting_many_lines_takes_linear_time(spark):
    text = "\n".join(f"the same line again number {i % 7}" for i in range(200_000))
    frame = spark.createDataFrame([(1, text), (2, text), (3, None)], DOCUMENT).cache()
    frame.count()
    started = time.monotonic()
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert time.monotonic() - started < 60
    assert got[1].text == "the same line again number 0" and (got[1].n_lines, got[1].n_dropped) == (200_000, 199_999)
    assert got[2].text == "" and got[3].text is None


def test_quality_counts_match_a_plain_count():
    rng = random.Random(3)
    parts = ["ab", "é", "漢字", "a", "$", "#|", " ", "\n", "\t", "  ", "ab ab ab ", "\n\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    words = split_words(*text_bytes(pa.array(texts)))
    counts = quality.text_counts(words, words.hashes())
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[j:j + 3]) for j in range(len(found) - 2)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = text.split("\n")
        doubled = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:j] for j, line in enumerate(lines))
        assert [int(counts[c][i]) for c in quality.COUNTS] == [
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(repeated)]


def test_packed_pieces_hold_the_library_ids(spark):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choices(["Word", "naïve", "12", "x!", "漢字"], k=rng.randint(0, 90)))) for i in range(120)] + [(120, None), (121, "long " * 5000)]
    path = bpe.vocabulary_file("word_bpe_49k.json")
    library, want = Tokenizer.from_file(path), {}
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            held = ids[at:at + 64]
            want[i, piece] = (at, len(held), zlib.crc32(np.array(held, "<u4").tobytes()))
    got = packing.pack_documents(spark.createDataFrame(texts, DOCUMENT), path, capacity=64).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want


@pytest.mark.parametrize("prior", [0.2, 0.5])
def test_hidden_positives_are_told_from_negatives(prior):
    rng = np.random.default_rng(5)

    def rows(positive: np.ndarray) -> SparseRows:
        """Five features each: positives draw from the first ten of forty more often."""
        index = np.where(rng.random((len(positive), 5)) < np.where(positive, 0.7, 0.1)[:, None], rng.integers(0, 10, (len(positive), 5)), rng.integers(10, 40, (len(positive), 5)))
        return SparseRows(index.ravel(), None, np.arange(0, index.size + 1, 5), 40)

    truth = rng.random(3000) < prior
    unlabelled = rows(truth)
    weights, bias = toxicity.nonnegative_pu_fit(rows(np.ones(500, bool)), unlabelled, prior)
    assert np.mean((unlabelled.times(weights) + bias > 0) == truth) > 0.88
