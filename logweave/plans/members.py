"""People records: schema binding, database loads, range scans and orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.ranking import global_rank
from logweave.sinks.files import write_json_new
from logweave.sources.database import append_rows, read_id_range
from logweave.sources.tables import MEMBERS, read_table
from logweave.session import fresh_folder

MEMBER_SCHEMA = "id bigint, name string, age int"


def bind_members(members: DataFrame) -> DataFrame:
    """(id, name, age) with surrounding white space removed from names; case and inner spaces kept."""
    name = F.regexp_replace(F.col("name"), r"^\s+|\s+$", "")
    return members.select(F.col("id").cast("long"), name.alias("name"), F.col("age").cast("int"))


def append_members(members: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append bound member rows to a database table; errors stop the job."""
    append_rows(bind_members(members), url, table, properties)


def member_id_range(members: DataFrame, lo: int = 1, hi: int = 4, partitions: int = 2) -> DataFrame:
    """Members with lo <= id <= hi as (id, code), split into ``partitions`` id ranges.

    The range filter reaches the scan; the surviving rows are range
    partitioned on id, the layout a partitioned database read produces
    (see :func:`read_member_id_range`).
    """
    kept = members.where(F.col("id").between(lo, hi)).select("id", "code")
    return kept.repartitionByRange(partitions, "id")


def read_member_id_range(spark: SparkSession, url: str, table: str, lo: int = 1, hi: int = 4,
                         partitions: int = 2, properties: dict[str, str] | None = None) -> DataFrame:
    """Read (id, code) for lo <= id <= hi from a database in parallel id ranges."""
    return read_id_range(spark, url, table, "id", lo, hi, partitions, properties).select("id", "code")


def custom_sort(members: DataFrame) -> DataFrame:
    """Members by score descending, age ascending, id ascending (NULLs last): rank, id, name, score, age."""
    order = [F.col("score").desc_nulls_last(), F.col("age").asc_nulls_last(), F.col("id").asc()]
    ranked = global_rank(members.select("id", "name", "score", "age"), order)
    return ranked.select("rank", "id", "name", "score", "age")


def oldest_members(spark: SparkSession, members: DataFrame, k: int = 2, view: str = "people") -> DataFrame:
    """The ``k`` oldest people (age descending, id ascending) through SQL over a named view."""
    members.select("id", "name", "age").createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, name, age FROM {view} WHERE age IS NOT NULL "
                     f"ORDER BY age DESC, id ASC LIMIT {int(k)}")


def write_oldest_members(spark: SparkSession, members: DataFrame, path: str, k: int = 2) -> None:
    """Write the oldest people as JSON lines; fails if ``path`` exists."""
    write_json_new(oldest_members(spark, members, k), path)


# --- jobs over a log folder -------------------------------------------------

def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MEMBERS)


def run_members_append_load(spark: SparkSession, folder: str) -> DataFrame:
    return bind_members(_members(spark, folder))


def run_member_id_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    return member_id_range(_members(spark, folder))


def run_members_custom_sort(spark: SparkSession, folder: str) -> DataFrame:
    return custom_sort(_members(spark, folder))


def run_oldest_members(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "oldest_members")
    write_oldest_members(spark, _members(spark, folder), out)
    return spark.read.schema(MEMBER_SCHEMA).json(out)


# --- reference SQL (DuckDB) over the raw tables -------------------------------

MEMBERS_APPEND_LOAD_SQL = r"SELECT id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, age FROM members"

MEMBER_ID_RANGE_SCAN_SQL = "SELECT id, code FROM members WHERE id BETWEEN 1 AND 4"

MEMBERS_CUSTOM_SORT_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, age ASC NULLS LAST, id ASC) AS rank,
       id, name, score, age FROM members
"""

OLDEST_MEMBERS_SQL = "SELECT id, name, age FROM members WHERE age IS NOT NULL ORDER BY age DESC, id ASC LIMIT 2"
