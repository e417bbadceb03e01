"""Importance resampling against a plain count of every text's features."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from logweave.llm import importance_resampling as ir

DOCUMENT = "doc_id long, text string, score string, rank int"


def _features(text: str | None, longest: int) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(documents: list[tuple], target: list, longest: int, buckets: int) -> dict:
    def bucket(feature: str) -> int:
        return zlib.crc32(feature.encode()) % buckets

    corpus = Counter(bucket(f) for _, text in documents for f in _features(text, longest))
    wanted = Counter(bucket(f) for text in target for f in _features(text, longest))
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
             for b in range(buckets)]
    rows = {}
    for i, text in documents:
        features = _features(text, longest)
        weight = sum(gains[bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i, text in documents if len(_features(text, 1)) >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[:len(fit) * 10 // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("longest,buckets", [(1, 10_000), (3, 50)])
def test_scores_match_a_plain_count(spark, longest, buckets):
    rng = random.Random(9)
    words = ["alpha", "Beta", "B2", "naïve", "ÉTÉ", "漢字", "don't", "x_y", "a\x7fb", "end."]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(40)]
    documents = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 8)))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, "\n\n"), (303, "..."), (304, "same line\r\n" * 30_000)]
    target = ["alpha beta\nnaïve", None, "漢字 b2"]
    got = ir.resample(spark.createDataFrame([(i, t, "clash", 0) for i, t in documents], DOCUMENT).repartition(3),
                      spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=buckets).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == _expected(documents, target, longest, buckets)
    assert sum(r.rank is not None for r in got) > 5


def test_repeated_and_missing_ids_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    rows = [(1, "word " * 30, "", 0)] * 20 + [(None, "word " * 30, "", 0)] * 2
    got = ir.resample(spark.createDataFrame(rows, DOCUMENT), target).collect()
    assert len(got) == 22 and sorted(r.rank for r in got if r.rank) == [1, 2]
    assert ir.resample(spark.createDataFrame([], DOCUMENT), target).count() == 0
