"""Helpers shared by the corpus operators: settled tables and Arrow batches cut by size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import delete_folder, fresh_folder

#: Bytes of text that a task works on at once: hashes of every place in it take many times as much.
SLICE_BYTES = 1_000_000


def settle(df: DataFrame, label: str, written: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return the written table.

    Later steps read the files, so nothing upstream runs twice and a lost
    executor costs only the tasks that it was running.  The new folder is added
    to ``written``, for ``delete_settled``.
    """
    path = fresh_folder(df.sparkSession, label)
    if written is not None:
        written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Spark's setting that deletes the shuffle files of a query when it ends, not when its plan is garbage collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def delete_settled(spark: SparkSession, written: list[str]) -> None:
    """Delete settled tables that no later step reads; ``written`` is emptied."""
    while written:
        delete_folder(spark, written.pop())


def settle_and_clean(df: DataFrame, label: str, written: list[str] | None = None) -> DataFrame:
    """Like ``settle``, and delete the shuffle files behind the table at once, for jobs with many large shuffles."""
    conf = df.sparkSession.conf
    usual = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return settle(df, label, written)
    finally:
        conf.set(SHUFFLE_CLEANUP, usual)


#: Flags for each key of a table, and the fewest and most flags in all: 128 kB to 16 MB of bits.
FLAGS_PER_KEY, FEWEST_FLAGS, MOST_FLAGS = 16, 1 << 20, 1 << 27


def key_flags(table: DataFrame, size: int | None = None) -> np.ndarray:
    """Flags of the 64-bit keys in the column ``key``, 64 in each number: a key whose flag is not set is not there.

    ``size`` is the number of flags, a power of two.  Without it there are enough
    for the keys of the table, so that few other keys meet a set flag.
    """
    if size is None:
        size = min(max(1 << (FLAGS_PER_KEY * table.count()).bit_length(), FEWEST_FLAGS), MOST_FLAGS)
    found = (table.groupBy(F.expr(f"shiftright(pmod(key, {size}), 6)").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(pmod(key, 64) as int)))").alias("bits")).toArrow())
    packed = np.zeros(size // 64, np.int64)
    packed[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return packed.view(np.uint64)


def flagged(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the flag of each unsigned key is set."""
    place = keys & np.uint64(64 * len(flags) - 1)
    return (flags[(place >> np.uint64(6)).view(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def among_columns(documents: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work``, which adds columns to (doc_id, text) rows or drops some of them, and return the columns of ``documents``.

    Meanwhile the other columns have names that no operator uses, so those of the caller can't clash with new ones.
    """
    names = {c: c if c in ("doc_id", "text") else f"_column_{i}" for i, c in enumerate(documents.columns)}
    done = work(documents.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())))
    return done.select(*(F.col(name).alias(c) for c, name in names.items()))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``max_rows`` rows whose texts hold about ``max_bytes`` at most.

    A null text counts as empty and comes out as one.  A single longer text
    makes a run of its own: rows are never cut.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at), "")
        batch = batch.set_column(at, column, texts)
        sizes = pc.binary_length(texts).to_pylist()
        first, held = 0, 0
        for row, size in enumerate(sizes):
            if row > first and (held + size > max_bytes or row - first == max_rows):
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if len(sizes) > first:
            yield batch.slice(first)
