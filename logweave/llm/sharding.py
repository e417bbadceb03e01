"""Extendible hashing: split rows into shards that each fit a byte limit.

The directory is indexed by the leading bits of a row's hash.  It starts as one
bucket, and only a bucket over the limit is split, on one more bit, until every
bucket fits.  Bytes are counted per hash prefix, ``BITS_PER_ROUND`` bits at a
time; rows in buckets that fit are not counted again.

The leading ``KEY_BITS`` bits come from the key alone.  The bits after them
differ from row to row, so a key that repeats past the limit is split like any
other bucket.  A single row over the limit gets a shard of its own.  A null key
hashes like any other value, a null size counts as 0, and an empty table has
no shards.  Each shard is written to a folder of its own, with whole rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.llm.tables import settle
from logweave.session import fresh_folder
from logweave.sources.tables import read_table

#: Text of one shard: a training worker can hold it in memory and shuffle it there.
SHARD_BYTES = 16 * 1024 * 1024
HASH_BITS, KEY_BITS, BITS_PER_ROUND = 60, 36, 12


def _leading(bits: Column, value: Column, width: int) -> Column:
    """The leading ``bits`` of a number that is ``width`` bits wide."""
    return F.call_function("shiftright", value, (F.lit(width) - bits).cast("int"))


def bucket_directory(rows: DataFrame, limit: int) -> DataFrame:
    """The buckets (depth, prefix, shard_bytes) that ``rows`` (hash, bytes) split into."""
    found, left, depth = [], rows, 0
    while True:
        deepest = min(depth + BITS_PER_ROUND, HASH_BITS)
        fine = left.groupBy(_leading(F.lit(deepest), F.col("hash"), HASH_BITS).alias("fine")).agg(F.sum("bytes").alias("bytes"))
        levels = settle(fine.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
                        .groupBy("depth", _leading(F.col("depth"), F.col("fine"), deepest).alias("prefix"))
                        .agg(F.sum("bytes").alias("shard_bytes")), "hash-directory")
        # A bucket exists where the one above it was too large; the root always does.
        split = levels.where(F.col("shard_bytes") > limit).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"))
        made = (levels.withColumn("above", F.shiftright("prefix", 1)).join(split, ["depth", "above"], "left_semi").drop("above")
                .unionByName(levels.where("depth = 0")))
        found.append(made.where((F.col("shard_bytes") <= limit) | (F.col("depth") == HASH_BITS)))
        over = levels.where((F.col("depth") == deepest) & (F.col("shard_bytes") > limit)).select(F.col("prefix").alias("over"))
        if deepest == HASH_BITS or over.isEmpty():
            return functools.reduce(DataFrame.unionByName, found)
        left = left.join(over, _leading(F.lit(deepest), F.col("hash"), HASH_BITS) == F.col("over"), "left_semi")
        depth = deepest


def assign_shards(rows: DataFrame, key: str, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with ``bytes``, ``shard_id``, ``depth`` (hash bits that pick the shard) and ``shard_bytes``.

    The rows are written once with their hashes, so that these can't change.
    """
    own = ("bytes", "hash", "shard_id", "depth", "prefix", "shard_bytes")
    key_part = F.shiftleft(F.xxhash64(key).bitwiseAND(F.lit((1 << KEY_BITS) - 1)), HASH_BITS - KEY_BITS)
    row_part = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << (HASH_BITS - KEY_BITS)) - 1))
    hashed = settle(rows.select(*(F.col(f"`{c}`") for c in rows.columns if c not in own), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"),
                                key_part.bitwiseOR(row_part).alias("hash")), "hashed-rows")
    fitting = hashed.where(F.col("bytes") <= limit)
    directory = settle(bucket_directory(fitting.select("hash", "bytes"), limit), "shard-directory")
    depths = [r[0] for r in directory.select("depth").distinct().collect()]  # at most HASH_BITS + 1
    shard_id = F.pow(F.lit(2), F.col("depth")).cast("long") + F.col("prefix")
    placed = (fitting.withColumn("depth", F.explode(F.array(*map(F.lit, depths)) if depths else F.array().cast("array<int>")))
              .withColumn("prefix", _leading(F.col("depth"), F.col("hash"), HASH_BITS))
              .join(directory, ["depth", "prefix"]).withColumn("shard_id", shard_id))
    alone = (hashed.where(F.col("bytes") > limit).withColumn("depth", F.lit(HASH_BITS)).withColumn("prefix", F.col("hash"))
             .withColumn("shard_bytes", F.col("bytes")).withColumn("shard_id", -F.col("hash") - 1))
    return placed.unionByName(alone).drop("hash", "prefix")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write every shard to a folder of its own; one task writes it, so it has one file."""
    assigned.repartition("shard_id").write.option("compression", "zstd").partitionBy("shard_id").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all shards in ``path``; ``schema`` is that of the rows that were written."""
    return spark.read.schema(schema).parquet(path)


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table into shards by the bytes of its texts; return where each row lies."""
    assigned = assign_shards(read_table(spark, folder, "documents"), "doc_id", F.octet_length("text"))
    out = fresh_folder(spark, "shards")
    write_shards(assigned, out)
    return read_shards(spark, out, assigned.schema).select("doc_id", "bytes", "shard_id", "depth", "shard_bytes")
