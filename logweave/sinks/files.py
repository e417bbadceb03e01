"""File outputs: text lines, JSON lines and per-key folders."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import child_folders, is_committed


def tuple_line(*cols: Column) -> Column:
    """Render columns as ``(a,b,...)``, NULL as ``null``."""
    parts = [F.coalesce(c.cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_text_lines(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Write one text line ``(c1,c2,...)`` per row into a new folder (fails if ``path`` exists)."""
    df.select(tuple_line(*[F.col(c) for c in cols]).alias("value")).write.mode("errorifexists").text(path)


def write_json_new(df: DataFrame, path: str) -> None:
    """Write JSON lines; fail if ``path`` already exists."""
    df.write.mode("errorifexists").json(path)


def write_per_key(df: DataFrame, path: str, key: str, sort_cols: Sequence[Column] = ()) -> str:
    """Write one folder per distinct ``key`` value as a new run under ``path``; return the run folder.

    Each call writes ``path/run=<time>-<id>/<key>=<value>/``; readers take
    the latest committed run (:func:`latest_run`), so a rerun replaces the
    previous output without deleting it.  Rows are hash-clustered by key into
    the session's shuffle partition count (an explicit count, so the folders
    are written by that many tasks in parallel rather than coalesced into
    one), and each folder gets one file.  Folder names escape special
    characters and keep case, so keys differing only in case stay apart.
    """
    run = f"{path.rstrip('/')}/run={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartition(n, F.col(key))
    if sort_cols:
        out = out.sortWithinPartitions(F.col(key), *sort_cols)
    out.write.mode("errorifexists").partitionBy(key).parquet(run)
    return run


def latest_run(spark: SparkSession, path: str) -> str | None:
    """The newest committed run folder written by :func:`write_per_key` under ``path``."""
    runs = [r for r in child_folders(spark, path, "run=") if is_committed(spark, f"{path.rstrip('/')}/{r}")]
    return f"{path.rstrip('/')}/{runs[-1]}" if runs else None
