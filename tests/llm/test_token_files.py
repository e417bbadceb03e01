"""Token files: exact round trips of ids and documents, odd rows included."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import token_files
from logweave.llm.bpe import vocabulary_file

DOCUMENT = "doc_id long, text string, start string, ids int"


@pytest.mark.parametrize("ids", [
    [7], [0, 2**32 - 1], [5] * 1024, list(range(1024)), [3] * 1000 + [50_000] * 20, [2**31] * 700 + [0] * 300])
def test_blocks_return_their_ids(ids):
    ids = np.array(ids, np.uint32)
    stored = token_files.pack_block(ids)
    assert token_files.unpack_block(np.frombuffer(stored, np.uint8), len(ids)).tolist() == ids.tolist()


def test_rare_large_ids_do_not_widen_a_block():
    plain, patched = np.arange(1024, dtype=np.uint32) % 16, np.arange(1024, dtype=np.uint32) % 16
    patched[[5, 900]] = 50_000
    assert len(token_files.pack_block(patched)) == len(token_files.pack_block(plain)) + 2 * 6


def test_a_file_reads_any_run_of_ids():
    ids = np.random.default_rng(2).integers(0, 50_000, 5000).astype(np.uint32)
    held = token_files.TokenFile(token_files.pack_file(3, 1, [4, None], np.array([1000, 4000]), ids) + b"\n")
    assert held.doc_ids.to_pylist() == [4, None] and held.counts.tolist() == [1000, 4000]
    for first, end in [(0, 5000), (1023, 1025), (4999, 9000), (2048, 3072), (7, 7)]:
        assert held.ids(first, end).tolist() == ids[first:end].tolist()


def test_files_hold_every_document_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 4000)
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choices(["word", "Ωmega", "x\ny", "12", "<|endoftext|>"], k=rng.randint(0, 60)))) for i in range(500)]
    texts += [(500, "long " * 60_000), (501, None), (502, ""), (None, "no id"), (7, "repeated id"), (7, "repeated id")]
    rng.shuffle(texts)
    path = vocabulary_file("byte_bpe_50k.json")
    documents = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts], DOCUMENT).repartition(5)
    token_files.write_token_files(documents, path, f"{scratch}/tokens", ids_per_file=3000)
    assert spark.read.parquet(f"{scratch}/tokens/files").count() > 8  # several files in some parts
    library = Tokenizer.from_file(path)
    want = sorted((i is not None, i or 0, zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
                  for i, t in texts)
    got = sorted(token_files.token_places(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids_crc32) for r in got) == want
    assert [(r.doc_id is not None, r.doc_id or 0) for r in got] == [w[:2] for w in want]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_an_empty_table_gives_no_documents(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], DOCUMENT), vocabulary_file("byte_bpe_50k.json"), f"{scratch}/none")
    assert token_files.token_places(spark, f"{scratch}/none").count() == 0
