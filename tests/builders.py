"""Hand-made export rows for the tests, in the export's nested schema."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

from seqfunnel.schema import SHOP_EVENTS_SCHEMA

S, V, C, P = "select_item", "view_item", "add_to_cart", "purchase"
DAY0 = dt.datetime(2023, 11, 5, tzinfo=dt.timezone.utc)


def micros(when: dt.datetime) -> int:
    return int((when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000 + when.microsecond


def at(seconds: float, day: dt.datetime = DAY0) -> int:
    """Microseconds of ``day`` plus ``seconds``."""
    return micros(day) + int(round(seconds * 1_000_000))


def event(user, ts, name, items=(), sid=None, category="desktop", shard=None,
          params=None, country="(not set)", ecommerce=None, item_rows=None):
    """One export row. ``items`` are item names; ``item_rows`` full item tuples."""
    if params is None:
        params = [] if sid is None else [("ga_session_id", (None, sid, None, None))]
    if item_rows is None:
        item_rows = [(None, n, None, None, None, None) for n in items]
    day = dt.datetime.fromtimestamp(ts // 1_000_000, dt.timezone.utc).strftime("%Y%m%d")
    return (shard or day, ts, name, params, 1, user, None, (category, "os", "en"),
            (country, "city"), ecommerce, item_rows)


def write_events(spark: SparkSession, rows, root: str) -> str:
    """Write rows as ``shop_events.parquet`` in a new folder below ``root``."""
    folder = os.path.join(root, uuid.uuid4().hex[:8])
    df = spark.createDataFrame(rows, SHOP_EVENTS_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, "shop_events.parquet"))
    return folder


def collect(df):
    return sorted(tuple(r) for r in df.collect())
