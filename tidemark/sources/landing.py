"""Batch and stream readers for landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas


FEED_ENTRY = "id STRING, title STRING, updated STRING, category STRUCT<_term: STRING>, link STRUCT<_href: STRING>"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (never inferred).

    Column pruning and filters of the caller reach the parquet scan.
    """
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(tables_dir, name))


def read_landing_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read JSON-lines landing files of table ``name`` with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).json(path)


def read_landing_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """``read_landing_json`` with one more column, ``line``: the text of a line that does not fit the schema, else NULL."""
    return (spark.read.schema(f"{schemas.LANDED[name]}, line STRING")
            .option("columnNameOfCorruptRecord", "line").json(path))


def stream_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a folder of landing files as a stream with the declared schema.

    New files are picked up in modification order; the checkpoint of the
    sink records which files were consumed, so a restart neither skips nor
    repeats a file.
    """
    reader = spark.readStream.schema(schemas.LANDED[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_filings(spark: SparkSession, path: str) -> DataFrame:
    """Current-event filings from Atom XML feed files: one row per ``entry`` with its
    id, title, updated time, category term and link address."""
    entries = (spark.read.format("xml").schema(FEED_ENTRY).option("rowTag", "entry")
               .option("attributePrefix", "_").load(path))
    return entries.select(F.col("id").alias("entry_id"), "title", F.col("link._href").alias("link"), "updated",
                          F.col("category._term").alias("category"))
