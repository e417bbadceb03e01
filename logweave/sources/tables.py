"""Batch readers for the raw log tables.

Tables are Parquet files named ``<table>.parquet`` in one folder.  Readers
return the scan only; callers select and filter, and Catalyst pushes both into
the scan (``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

GAME_LOG = "game_log"
CELL_VISITS = "cell_visits"
CELL_SITES = "cell_sites"
WEB_ACCESS = "web_access"
IP_RANGES = "ip_ranges"
ITEM_MESSAGES = "item_messages"
CLICK_MESSAGES = "click_messages"
TEXT_ENVELOPES = "text_envelopes"
TRACK_DOCS = "track_docs"
STOCK_ORDERS = "stock_orders"
STOCK_ORDER_LINES = "stock_order_lines"
MEMBERS = "members"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a log folder."""
    return spark.read.parquet(table_path(folder, name))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str) -> DataFrame:
    """Read headerless, unquoted delimited log files with a declared schema.

    Fields are taken by position and typed by the schema; a field that does
    not parse becomes NULL (a short row fills the missing fields with NULL),
    so the caller can quarantine it instead of failing the job.
    """
    return (spark.read.schema(schema)
            .options(sep=sep, quote="", escape="", header="false", mode="PERMISSIVE",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
