"""Prepare a text corpus for training: filter, deduplicate and pack the ``documents`` table.

Each stage takes the documents that the stage before it kept, works on all of
them, and is written before the next one starts.  Toxic texts and texts of poor
quality go first, then repeated lines, then near copies; what is left is packed
into token sequences.  All stages but the last return the columns of
``documents``, whatever other columns it has; the last returns one row per piece.

Texts that are null, empty or without words fail the quality counts.  A doc_id
stands for one document: rows that repeat one stay or go together.  Rows without
an id are judged like all others, but have no place in the order by which later
repeats are found, so they keep their lines and stay.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import jaccard_join, line_dedup, packing, quality, toxicity
from logweave.llm.bpe import vocabulary_file
from logweave.llm.tables import among_columns
from logweave.session import fresh_folder
from logweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that score as toxic, with a model trained on ``labels``."""
    model = toxicity.train(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return among_columns(docs, lambda rows: toxicity.score_texts(rows, model).where(F.col("toxicity") < toxicity.TOXIC_FROM))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality counts or the classifier trained on ``labels``."""
    model = quality.train(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return among_columns(docs, lambda rows: quality.judge_quality(rows, model).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones, and drop documents of which no word is left."""
    cut = among_columns(docs, lambda rows: line_dedup.drop_repeated_lines(rows).where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"[^ \t-\r]")))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = jaccard_join.similar_documents(docs.select("doc_id", "text")).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each written to the shared folder and read by the next."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
