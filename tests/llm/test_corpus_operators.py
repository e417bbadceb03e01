"""Corpus operators against brute force or exact round trips, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.llm import block_search, bpe, jaccard_join, line_dedup, packing, quality, sharding, suffix_tree_lm, toxicity, warc_archive

DOCUMENT = "doc_id long, text string, n_shingles int"
WORDS = [f"w{i}" for i in range(400)]


def _text(rng: random.Random, size: int) -> str:
    return " ".join(rng.choices(WORDS, k=size))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, near copies, null, empty, blank, short and long ones, and a repeated line."""
    rng = random.Random(7)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "a b c"), (6, _text(rng, 20_000))]
    for group in range(12):
        base = _text(rng, 120).split()
        for copy in range(6):
            words = list(base)
            for _ in range(copy % 4):
                words[rng.randrange(120)] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(words[:60]) + "\n" + " ".join(words[60:]) + "\nthe same closing line in every text"))
    return [(i, t, 0) for i, t in rows]


def _shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, bool(words))))


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {i: _shingles(t, 4) for i, t, _ in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = jaccard_join.similar_documents(spark.createDataFrame(texts, DOCUMENT), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_near_duplicates_of_many_short_texts_in_one_batch(spark):
    rows = [(i, f"short text {i % 9000}", 0) for i in range(10_000)]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, DOCUMENT).coalesce(1), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (1, i % 9000) for i in range(10_000)}


def _one_edit(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_line_dedup_matches_all_pairs(spark, texts):
    short = ["All rights reserved.", "all rights reserved.", "All  rights reserved. ", "", "one", "a b c d"]
    texts = texts + [(len(texts) + i, "\n".join([*short[i:], "", *short]), 0) for i in range(4)]
    earlier, want = [], {}
    for i, text, _ in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            if not words or not any(words == e or min(len(words), len(e)) >= 5 and _one_edit(words, e) for e in earlier):
                kept.append(line)
            earlier.append(words)
        want[i] = None if text is None else "\n".join(kept)
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, DOCUMENT)).collect()
    assert {r.doc_id: r.text for r in got} == want


def test_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "a", "aaa", "é", "1", "漢字", "'s", "<|endoftext|>", "<|", "😀", "!!", "word", "Word"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40))), 0) for i in range(300)] + [(300, None, 0), (301, "", 0)]
    encoded = bpe.encode_texts(spark.createDataFrame(rows, DOCUMENT), path)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    assert {r.doc_id: r.text for r in bpe.decode_ids(encoded, path).collect()} == {i: t or "" for i, t, _ in rows}


def test_archive_round_trip(spark, scratch):
    large = "é" * 700
    rows = [(1, "u1", large), (2, "u2\r\nX: y", large), (3, None, "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", large), (6, "u6", large)]
    warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive")
    got = warc_archive.read_records(spark, f"{scratch}/archive").collect()
    assert sorted((r.page_id, bytes(r.payload).decode(), r.record_type, r.refers_to or 0) for r in got) == [
        (1, large, "revisit", 6), (2, large, "revisit", 6), (3, "small", "response", 0), (4, "small", "response", 0),
        (5, "", "response", 0), (6, large, "response", 0), (6, large, "response", 0)]
    assert all(r.payload_digest == hashlib.sha1(bytes(r.payload)).hexdigest() for r in got)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3


def test_top_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 8]) for i in range(500)]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0]), (502, [float("nan")] * 4), (503, [float("inf")] * 4)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in block_search.top_vectors(frame, frame.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64)
    assert got == {q: [(int(i), int((whole @ whole[q])[i])) for i in np.lexsort((np.arange(500), -(whole @ whole[q]))) if i != q][:10] for q in range(0, 500, 100)}


def test_shards_fit_their_limit(spark):
    rows = [(i % 50 if i < 3000 else 7, "x" * (i % 90), 0) for i in range(5000)] + [(None, None, 0), (1, "y" * 9000, 0)]
    got = sharding.assign_shards(spark.createDataFrame(rows, DOCUMENT).select("doc_id", "text"), "doc_id", F.octet_length("text"), 4000).collect()
    held = Counter()
    for r in got:
        held[r.shard_id] += r.bytes
    assert len(got) == len(rows) and all(held[r.shard_id] == r.shard_bytes for r in got)
    assert sorted(held.values())[-1] == 9000 and sorted(held.values())[-2] <= 4000


def test_packing_places_every_piece_once(spark):
    rng = random.Random(5)
    rows = [(i, 0, 0, rng.randint(1, 100), 0) for i in range(3000)]
    got = packing.pack_pieces(spark.createDataFrame(rows, packing.PIECE_SCHEMA), 100, 300).collect()
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for held in bins.values():
        ends = np.cumsum([0] + [size for _, size in sorted(held)])
        assert [at for at, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 100
    assert sorted(r.doc_id for r in got) == list(range(3000))
    assert len(bins) <= 1.02 * packing.fewest_bins(np.array([r[3] for r in rows]), 100)


def test_text_scores_use_all_training_tokens(spark, texts):
    rows = [(i, i % 5 == 1, t) for i, t, _ in texts]
    got = {r.doc_id: r for r in suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).collect()}
    counts = Counter(w for _, held, t in rows if not held for w in [*(t or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, _, text in rows:
        tokens = [*(text or "").lower().split(), None]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert got[i].base_score == pytest.approx(base)
    copies = [got[i] for i, held, _ in rows if held and i > 6]  # near copies of training texts; text 6 is random
    assert sum(r.score for r in copies) > sum(r.base_score for r in copies)


def test_text_scores_learn_rare_sequences_of_a_large_corpus(spark):
    rows = [(0, False, "filler " * 700_000), *((i, False, "rare pair") for i in range(1, 7)), (7, True, "rare pair"), (8, True, "pair rare")]
    got = {r.doc_id: r.score - r.base_score for r in suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).collect()}
    assert got[7] > 8 and got[8] < 1


def test_classifiers_learn_from_labels(spark):
    rng = random.Random(11)
    rows, labels = [(9000, None, 0), (9001, "", 0)], []
    for i in range(600):
        words = rng.choices(WORDS, k=80)
        toxic, poor = i % 5 == 0, i % 4 == 0
        if toxic:
            words[rng.randrange(80)] = "insultword"  # made up for the test
        rows.append((i, " ".join(w + "%%" if poor else w for w in words), 0))
        labels.append((i, int(not poor), int(toxic)))
    documents = spark.createDataFrame(rows, DOCUMENT)
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(documents, marked).collect()}
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores.values())
    assert np.mean([scores[i].predicted == toxic for i, _, toxic in labels if scores[i].held_out]) > 0.95
    kept = {r.doc_id: r.kept for r in quality.judge_quality(documents, quality.train(documents, marked)).collect()}
    assert np.mean([kept[i] == bool(good) for i, good, _ in labels]) > 0.95 and not kept[9000] and not kept[9001]


def test_quality_learns_from_very_few_labels(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(w + "%%" if i % 2 else w for w in rng.choices(WORDS, k=80)), 0) for i in range(20)]  # made up for the test
    documents = spark.createDataFrame(rows, DOCUMENT)
    marked = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(4)], "doc_id long, quality int, toxic int")
    judged = quality.judge_quality(documents, quality.train(documents, marked)).collect()
    good = [r.good_probability for r in judged if r.doc_id % 2 == 0]
    poor = [r.good_probability for r in judged if r.doc_id % 2]
    assert min(good) > max(poor) and all(r.kept for r in judged if r.doc_id % 2 == 0)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    marked = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert jaccard_join.similar_documents(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert packing.pack_documents(none, bpe.vocabulary_file("word_bpe_49k.json")).count() == 0
    assert sharding.assign_shards(none.select("doc_id"), "doc_id", F.lit(1)).count() == 0
    assert toxicity.toxicity_scores(none, marked).count() == 0
    assert quality.judge_quality(none, quality.train(none, marked)).count() == 0
    assert suffix_tree_lm.score_texts(none.select("doc_id", F.lit(False).alias("held_out"), "text")).count() == 0


def test_repeated_phrases_and_lines():
    from logweave.llm.text_arrays import split_words, text_bytes

    words = split_words(*text_bytes(pa.array(["a b c d a b c", "x y\nx y\n\n\nx  y", ""])))
    counts = quality.text_counts(words, words.hashes())
    assert [counts[c].tolist() for c in ("n_words", "n_dup_lines", "n_repeat_words")] == [[7, 6, 0], [0, 1, 0], [6, 6, 0]]
