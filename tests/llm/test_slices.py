"""Memory that the text steps take beside their input."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from logweave.llm import jaccard_join, line_dedup, quality, tables, toxicity
from logweave.llm.text_arrays import split_words, text_bytes


def _quality(texts):
    words = split_words(*text_bytes(texts))
    hashes = words.hashes()
    return quality.text_counts(words, hashes), quality.QualityModel(np.zeros(quality.WIDTH), 1.0, 0.0).probability(words, hashes)


@pytest.mark.parametrize("step, module", [
    (_quality, quality), (toxicity.text_features, toxicity), (line_dedup.text_lines, line_dedup),
    (lambda texts: jaccard_join.text_sets(*jaccard_join.text_shingles(texts, 4)), jaccard_join)])
def test_a_large_batch_of_texts_takes_little_memory(step, module):
    drawn = np.random.default_rng(3).integers(0, 5_000, (4_000, 300))
    batch = pa.record_batch({"text": [" ".join(f"word{d}" for d in row) for row in drawn.tolist()]})
    assert batch.nbytes > 8_000_000
    tracemalloc.start()
    try:
        for part in tables.text_slices([batch], "text", module.SLICE_BYTES):
            step(part.column("text"))
        assert tracemalloc.get_traced_memory()[1] < 80_000_000
    finally:
        tracemalloc.stop()
