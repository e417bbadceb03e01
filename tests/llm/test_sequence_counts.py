"""Counts of word sequences against a plain count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.llm import suffix_tree_lm
from logweave.llm.text_arrays import sorted_order
from logweave.session import child_folders, work_root


def test_frequent_pairs_are_counted_over_all_blocks_and_parts(spark):
    random = np.random.default_rng(7)
    texts = [" ".join(random.choice(list("abcdefghijkl"), random.integers(0, 9))) for _ in range(120)] + [None, ""]
    rows = [(i, i % 5 == 1, text) for i, text in enumerate(texts)]
    plain = Counter()
    for _, held_out, text in rows:
        words = [*(text or "").split(), "the end"]
        if not held_out:
            plain.update(zip(words, words[1:]))

    documents = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").repartition(4)
    blocks = suffix_tree_lm.settle_and_clean(suffix_tree_lm.text_blocks(documents), "text-blocks")
    end = spark.range(1).select(F.lit(int(suffix_tree_lm.END.view(np.int64))).alias("key"))
    words = blocks.select(F.explode("word").alias("key")).distinct().union(end)
    found = suffix_tree_lm._followers(blocks, 1, words, parts=5).collect()

    often = {pair: times for pair, times in plain.items() if times >= suffix_tree_lm.LEAST_TIMES}
    assert 0 < len(often) < len(plain)
    assert sorted(r.times for r in found) == sorted(often.values())
    by_context = Counter()
    for r in found:
        by_context[r.context] += r.times
    expected = Counter()
    for (first, _), times in often.items():
        expected[first] += times
    assert sorted(by_context.values()) == sorted(expected.values())
    assert len({r.key for r in found}) == len(often)


def test_stored_word_numbers_take_little_more_than_a_byte_for_each_word(spark):
    # Made-up text in which a few of many words are frequent.
    drawn = np.random.default_rng(5).zipf(1.5, 100_000) % 20_000
    documents = spark.createDataFrame([(1, False, " ".join(f"w{d}" for d in drawn.tolist()))], "doc_id long, held_out boolean, text string")
    block = suffix_tree_lm.text_blocks(documents).select("held_out", "n_words", "numbers", "word").toArrow()
    stored = block.column("numbers")[0].as_py()
    assert len(pa.compress(stored, "lz4", asbytes=True)) < 1.6 * len(drawn)
    tokens = suffix_tree_lm.Tokens.read(*(block.column(c)[0] for c in block.column_names))
    assert len(tokens.hashes) == len(drawn) + 1
    _, first, number = np.unique(drawn, return_index=True, return_inverse=True)
    assert (tokens.hashes[:-1] == tokens.hashes[first][number]).all()


def test_a_block_is_read_a_few_texts_at_a_time(spark):
    rows = [(i, i % 5 == 1, "word " * (37 * i % 50)) for i in range(200)] + [(200, False, "long " * 900), (201, False, None)]
    block = suffix_tree_lm.text_blocks(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").coalesce(1)).select("held_out", "n_words", "numbers", "word").toArrow()
    columns = [block.column(c)[0] for c in block.column_names]
    whole, parts = suffix_tree_lm.Tokens.read(*columns), list(suffix_tree_lm.Tokens.parts(*columns, 300))
    assert max(len(p.hashes) for p in parts if len(p.held_out) > 1) <= 300 < max(len(p.hashes) for p in parts) == 901
    for name in ("held_out", "numbers", "hashes", "place"):
        assert (np.concatenate([getattr(p, name) for p in parts]) == getattr(whole, name)).all()
    assert sum(len(p.held_out) for p in parts) == len(rows)


def test_hashes_are_ordered_as_by_a_stable_sort():
    random = np.random.default_rng(9)
    spread = random.integers(0, 2**64, 5000, dtype=np.uint64)
    for keys in (spread, random.choice(spread[:300], 5000), spread >> np.uint64(50), spread[:1], spread[:0],
                 np.concatenate([spread, spread ^ np.uint64(1), spread])):
        assert (sorted_order(keys) == np.argsort(keys, kind="stable")).all()


def test_rounds_give_the_same_scores_and_leave_no_other_tables(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = [(i, i % 5 == 1, " ".join(random.choice(list("abcdefghijkl"), random.integers(0, 40)))) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string").repartition(7, "doc_id")
    at_once = {r.doc_id: r for r in suffix_tree_lm.score_texts(documents).collect()}

    monkeypatch.setattr(suffix_tree_lm, "PART_TOKENS", 500)
    root = f"{work_root(spark)}/logweave"
    before = set(child_folders(spark, root))
    scored = suffix_tree_lm.score_texts(documents)
    left = [name.rsplit("-", 1)[0] for name in set(child_folders(spark, root)) - before]
    assert left == ["text-scores"] * suffix_tree_lm.SCORE_ROUNDS
    in_rounds = {r.doc_id: r for r in scored.collect()}
    assert in_rounds.keys() == at_once.keys() and len(in_rounds) == len(rows)
    for i, r in in_rounds.items():
        assert r[:5] == at_once[i][:5] and r[5:] == pytest.approx(at_once[i][5:])
