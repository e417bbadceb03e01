"""The stages of the corpus pipeline one after another, on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = [f"w{i}" for i in range(900)]
#: Columns with names that the stages also use for their own results.
DOCUMENT = "doc_id long, text string, lang string, n_chars long, toxicity string, n_words string, kept string, n_lines int, component_id int"


def _text(rng: random.Random) -> str:
    return "\n".join(" ".join(rng.choices(WORDS, k=30)) for _ in range(4))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    texts = {i: _text(rng) for i in range(400)}
    for i in range(0, 400, 10):
        texts[i] = texts[i].replace("w", "insultword w", 6)  # made up for the test
    for i in range(1, 400, 10):
        texts[i] = "%% ## " * 80
    texts[2] = " ".join(rng.choices(WORDS, k=400))
    texts[402] = " ".join("changed" if i in (50, 200, 350) else w for i, w in enumerate(texts[2].split()))  # three edits: no repeated line, but a near copy
    texts[403] = texts[3].split("\n")[0] + "\n" + _text(rng)  # repeats one line
    texts[404], texts[405] = None, ""
    rows = [(i, t, "en", None, "clash", "clash", "clash", 1, 2) for i, t in texts.items()] + [(None, _text(rng), None, None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("run-corpus"))
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 != 1), int(i % 10 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_in_order(spark, folder, scratch):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == columns
    toxic, poor = {*range(0, 400, 10)}, {*range(1, 400, 10)}
    assert not kept["toxicity"] & toxic and len(kept["toxicity"]) >= 355
    assert not kept["quality"] & (poor | {404, 405}) and len(kept["quality"]) >= 315 and None in kept["quality"]
    lines = {r.doc_id: r for r in spark.read.parquet(f"{scratch}/line_dedup").collect()}
    assert len(lines[403].text.split("\n")) == 4 and lines[403].n_chars == len(lines[403].text) and lines[2].toxicity == "clash"
    assert kept["near_copies"] == kept["line_dedup"] - {402} and kept["packing"] == kept["near_copies"]


def test_no_documents(spark, folder, scratch):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
