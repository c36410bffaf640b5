"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources import storage
from vitrina.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table `name` under `base`, read by at least as many tasks as there are cores."""
    return read_table(spark, base, name, spread=True)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet to the shared scratch folder and read back.

    This cuts the lineage, survives lost executors, and gives the planner real
    sizes, so that later joins can be broadcast or split when skewed.
    """
    path = storage.scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z alone lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
