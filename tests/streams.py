"""Helpers that land a table as several files, as a stream source would receive it."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def land_in_chunks(table_path: str, landing: str, chunks: int, order_by: str, start: int = 0,
                   stop: int | None = None) -> None:
    """Write rows of a Parquet table, sorted by ``order_by``, as ``chunks`` files; land files start..stop."""
    os.makedirs(landing, exist_ok=True)
    t = pq.read_table(table_path)
    t = t.take(pc.sort_indices(t, sort_keys=[(order_by, "ascending")]))
    n = t.num_rows
    bounds = [round(i * n / chunks) for i in range(chunks + 1)]
    for i in range(start, chunks if stop is None else stop):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{landing}/chunk-{i:04d}.parquet")
        time.sleep(0.01)
