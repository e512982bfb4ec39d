"""Landing streams into raw, clean and quarantine tables, with every landed row accounted for.

A micro-batch is read once and written three times: all rows as they came, rejected rows with the rules they break, and the
rows that may enter the clean table.  Each goes to a folder named for the batch.  A batch that is run again after a stop
writes those folders anew, and only the newest complete one of a batch is ever read, so a stop between two writes neither
loses nor doubles a row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import quality
from tidemark.sources.landing import stream_table
from tidemark.tables.sinks import complete_parts, publish, read_current

REJECTED = "landed_at TIMESTAMP, source STRING, rules ARRAY<STRING>, row_json STRING"


@dataclass(frozen=True)
class Source:
    """A landing, its row rules, and which copy of a key is kept."""

    table: str
    rules: tuple[quality.Rule, ...]
    keys: tuple[str, ...]
    keep: str


SOURCES = {
    "bars": Source("bar_landing", quality.BAR_RULES, ("ticker", "date"), "latest"),
    "news": Source("news_landing", quality.NEWS_RULES, ("id",), "first"),
    "fundamentals": Source("fundamentals_landing", quality.FUNDAMENTALS_RULES, ("ticker", "period"), "first"),
}


def _parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of all batches in a folder."""
    paths = complete_parts(spark, folder)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def raw_rows(spark: SparkSession, warehouse_dir: str, source: str) -> DataFrame:
    """Every landed row, exact copies included."""
    return _parts(spark, f"{warehouse_dir}/raw/{source}", schemas.LANDED[SOURCES[source].table])


def rejected_rows(spark: SparkSession, warehouse_dir: str, source: str) -> DataFrame:
    """Rejected rows as JSON with the rules that they break."""
    return _parts(spark, f"{warehouse_dir}/quarantine/{source}", REJECTED)


def clean_rows(spark: SparkSession, warehouse_dir: str, source: str) -> DataFrame | None:
    """The clean table: one row per key."""
    return read_current(spark, f"{warehouse_dir}/clean/{source}", schemas.LANDED[SOURCES[source].table])


def ingest_source(spark: SparkSession, landing_dir: str, source: str, warehouse_dir: str, checkpoint: str, files_per_batch: int = 50) -> None:
    """Take in a landing's new files and bring its clean table up to date.

    Batches keep one row per key of their own before they write it; the clean table then settles repeats between batches.
    """
    kind = SOURCES[source]

    def write(batch: DataFrame, number: int) -> None:
        part, batch = f"batch={number:09d}", batch.persist()
        publish(batch, f"{warehouse_dir}/raw/{source}/{part}")
        rejected = quality.quarantine(batch, kind.rules, source)
        landed_at = F.get_json_object("row_json", "$.landed_at").cast("timestamp")
        publish(rejected.select(landed_at.alias("landed_at"), "source", "rules", "row_json"), f"{warehouse_dir}/quarantine/{source}/{part}")
        publish(quality.dedup(quality.expect(batch, kind.rules), kind.keys, "landed_at", kind.keep), f"{warehouse_dir}/arrived/{source}/{part}")
        batch.unpersist()

    files = stream_table(spark, landing_dir, kind.table, max_files_per_trigger=files_per_batch)
    query = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    arrived = _parts(spark, f"{warehouse_dir}/arrived/{source}", schemas.LANDED[kind.table])
    publish(quality.dedup(arrived, kind.keys, "landed_at", kind.keep), f"{warehouse_dir}/clean/{source}")


def landing_account(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """(source, landed_on, landed, rejected, repeated, kept): what became of each day's rows, counted in the written tables."""
    parts = []
    for source in SOURCES:
        tables = {"landed": raw_rows(spark, warehouse_dir, source), "rejected": rejected_rows(spark, warehouse_dir, source),
                  "kept": clean_rows(spark, warehouse_dir, source)}
        for name, rows in tables.items():
            if rows is not None:
                parts.append(rows.select(F.lit(source).alias("source"), F.to_date("landed_at").alias("landed_on"), F.lit(name).alias("fate")))
    count = lambda fate: F.count(F.when(F.col("fate") == fate, 1))
    rows = reduce(DataFrame.unionByName, parts).groupBy("source", "landed_on").agg(*[count(f).alias(f) for f in ("landed", "rejected", "kept")])
    return rows.select("source", "landed_on", "landed", "rejected", (F.col("landed") - F.col("rejected") - F.col("kept")).alias("repeated"), "kept")
