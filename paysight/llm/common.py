"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.session import checkpoint_root
from paysight.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# White space is space and the control characters tab to carriage return; a word is a run of anything else.
WHITE_SPACE = r"\x20\x09-\x0D"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, as stored."""
    return spark.read.parquet(table_path(root, name))


def whole_text(column: str) -> Column:
    """The text of a row; null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else, whatever the locale."""
    return F.translate(text, UPPER, UPPER.lower())


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
