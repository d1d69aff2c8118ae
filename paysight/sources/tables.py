"""Table loaders: read the input tables with their declared schemas.

Files are read lazily; a declared column that is missing or has another type
fails the load instead of producing silently wrong reports. Only the declared
columns are selected, so column pruning reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysight.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and select the declared columns in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([field.name for field in schema.fields])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", where=None) -> DataFrame:
    """Read table ``name`` from ``root`` and conform it to its declared schema.

    ``where`` is applied before the declared columns are selected, so it may
    use storage-only columns: on a date-partitioned layout a predicate on the
    partition column prunes whole folders while files are listed.
    """
    df = spark.read.format(fmt).load(table_path(root, name))
    if where is not None:
        df = df.where(where)
    return conform(df, TABLES[name], name)


def declared_columns(name: str) -> str:
    """The declared columns of table ``name`` as a DDL column list, e.g. for JDBC ``customSchema``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in TABLES[name].fields)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    *,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table over JDBC with the declared schema of ``name``.

    Columns are read straight into the declared types (``customSchema``), so
    database-specific numeric and time types conform. With
    ``partition_column`` the read is split into ``num_partitions`` range
    queries that run in parallel; filters applied to the result are pushed
    into each query's WHERE clause. ``table`` may also be a parenthesised
    query with an alias.
    """
    schema = TABLES[name]
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", declared_columns(name))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    lowered = {c.lower(): c for c in df.columns}
    df = df.select([df[lowered[f.name.lower()]].alias(f.name) for f in schema.fields if f.name.lower() in lowered])
    return conform(df, schema, name)


class Tables:
    """The input tables of one folder, read on demand with declared schemas.

    ``filters`` maps a table name to a predicate applied while reading, for
    example a partition predicate matching the period a job needs.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", filters: dict | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.filters = dict(filters or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name, self.fmt, self.filters.get(name))
        raise AttributeError(name)


RANGE_COLUMNS = ("finalized_at", "created_at")


def payments_in_range(payments: DataFrame, start, end, column: str = "finalized_at") -> DataFrame:
    """Stored payment rows whose ``column`` lies in [start, end], both ends inclusive.

    The bounds are literals on the raw column, so they reach the Parquet scan
    as pushed filters (row groups outside the range are skipped) or the JDBC
    query's WHERE clause. Repeated rows are returned as stored.
    """
    from pyspark.sql import functions as F

    from paysight.functions.time import ts

    if column not in RANGE_COLUMNS:
        raise ValueError(f"column must be one of {RANGE_COLUMNS}")
    return payments.where((F.col(column) >= ts(start)) & (F.col(column) <= ts(end)))


def load_payments_conformed(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The payment extract with its declared schema, one row per payment_id.

    Stored copies of a payment are identical, so removing repeated rows leaves
    exactly one row per payment; nothing else is filtered.
    """
    return read_table(spark, root, "payments", fmt).distinct()

PAYMENTS_IN_RANGE_SQL = """
SELECT * FROM payments
WHERE finalized_at BETWEEN TIMESTAMPTZ '2024-01-15 20:30:00+00' AND TIMESTAMPTZ '2024-02-14 20:30:00+00'
"""

LOAD_PAYMENTS_CONFORMED_SQL = "SELECT DISTINCT * FROM payments"
