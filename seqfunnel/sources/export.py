"""The export tables as DataFrames.

Tables live in one folder, one Parquet dataset each (``shop_events.parquet``,
``item_catalog.parquet``, ``country_zones.parquet``). A dataset may be a single file or a
folder partitioned by ``event_date``; either way it is read with its declared schema, and
shard filters on ``event_date`` become partition filters or Parquet pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.schema import (
    COUNTRY_ZONES_SCHEMA,
    EVENT_COLUMNS,
    ITEM_CATALOG_SCHEMA,
    SHOP_EVENTS_SCHEMA,
)


@dataclass(frozen=True)
class Period:
    """The export in ``folder`` as if it held only the shards from ``lo`` to ``hi`` (both
    included, None for no limit). Every analysis takes one in place of a folder."""

    folder: str
    lo: str | None = None
    hi: str | None = None


def table_path(data_dir: str | Period, name: str) -> str:
    folder = data_dir.folder if isinstance(data_dir, Period) else data_dir
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_events(spark: SparkSession, data_dir: str | Period) -> DataFrame:
    """The event export with its declared nested schema (no inference)."""
    events = (spark.read.schema(SHOP_EVENTS_SCHEMA).parquet(table_path(data_dir, "shop_events"))
              .select(*EVENT_COLUMNS))
    return scan_shard_range(events, data_dir.lo, data_dir.hi) if isinstance(data_dir, Period) else events


def read_item_catalog(spark: SparkSession, data_dir: str | Period) -> DataFrame:
    return spark.read.schema(ITEM_CATALOG_SCHEMA).parquet(table_path(data_dir, "item_catalog"))


def read_country_zones(spark: SparkSession, data_dir: str | Period) -> DataFrame:
    return spark.read.schema(COUNTRY_ZONES_SCHEMA).parquet(table_path(data_dir, "country_zones"))


def scan_shard_range(events: DataFrame, lo: str | None = None,
                     hi: str | None = None) -> DataFrame:
    """Rows whose export shard name lies in [lo, hi], compared as text. The shard
    decides, not the event's own time, so late rows stay with their shard."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("event_date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("event_date") <= F.lit(hi))
    return events.where(cond)


def scan_shard_prefix(events: DataFrame, prefix: str) -> DataFrame:
    """Rows whose export shard name starts with ``prefix`` (e.g. a month)."""
    return events.where(F.col("event_date").startswith(prefix))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches by column name, keeping every row (UNION ALL)."""
    if not batches:
        raise ValueError("at least one batch is needed")
    return reduce(lambda a, b: a.unionByName(b), batches)


def shuffle_rows(df: DataFrame, seed: int = 7) -> DataFrame:
    """All rows in a random order fixed by ``seed`` for the same input partitioning."""
    return df.withColumn("__r", F.rand(seed)).orderBy("__r").drop("__r")
