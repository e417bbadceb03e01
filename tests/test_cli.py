from __future__ import annotations

import pytest

from logweave import cli
from tests.conftest import data_dir


def test_run_writes_a_new_folder_and_refuses_to_replace_it(spark, scratch):
    out = f"{scratch}/top"
    assert cli.main(["run", "top_urls_per_host", "--logs", data_dir("sf0.001"), "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["host", "url", "hits", "rank"] and back.count() > 0
    with pytest.raises(Exception):
        cli.main(["run", "top_urls_per_host", "--logs", data_dir("sf0.001"), "--out", out])
