"""The report pack: the main reports of one period, saved as tab-separated text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.functions.names import STEPS
from seqfunnel.functions.params import SESSION_KEY
from seqfunnel.operators.funnel import NAME, TS, USER, report_order
from seqfunnel.plans import durations, funnels, sequences, sessions
from seqfunnel.session import scratch_path
from seqfunnel.sources.export import Period, read_events, table_path, union_batches
from seqfunnel.sources.report_io import read_report_tsv, write_report_tsv


def report_columns(events: DataFrame) -> DataFrame:
    """``events`` with only the columns and nested fields that the reports look at: a small part
    of an export. The declared schema reads the others back as NULL."""
    return events.select(
        "event_date", TS, NAME, USER,
        F.filter("event_params", lambda p: p["key"] == SESSION_KEY).alias("event_params"),
        F.struct("device.category").alias("device"),
        F.transform("items.item_name", lambda n: F.struct(n.alias("item_name"))).alias("items"))


def period_report_pack(spark: SparkSession, data_dir: str, lo: str = "20231101", hi: str = "20231231",
                       steps: Sequence[str] = STEPS, out_dir: str | None = None) -> DataFrame:
    """Funnel, path, session, duration and activity reports over the shards from ``lo`` to ``hi``.

    Each report is written to its own folder below ``out_dir`` (by default a new one in the shared
    checkpoint folder). Returns all of their counts: report, label (the row's key as text), measure
    (the count column) and value. The export is read once, and only in these shards; the reports then
    work on the few columns that they need.
    """
    base = out_dir or scratch_path(spark, "report-pack")
    period = scratch_path(spark, "report-period")
    report_columns(read_events(spark, Period(data_dir, lo, hi))).write.parquet(table_path(period, "shop_events"))
    reports = {
        "item_funnel": funnels.item_funnel(spark, period, steps=steps),
        "path_frequency": sequences.path_frequency(spark, period, steps),
        "session_funnel_by_device": sessions.session_funnel_by_device(spark, period),
        "run_duration_histogram": durations.run_duration_histogram(spark, period),
        "daily_active_clients": sessions.daily_active_clients(spark, period),
    }
    counts = []
    for name, report in reports.items():
        label, *measures = report.columns
        order = report_order(steps) if name == "item_funnel" else [F.col(label).asc()]
        write_report_tsv(report, f"{base}/{name}", order)
        saved = read_report_tsv(spark, f"{base}/{name}", report.schema)
        counts += [saved.select(F.lit(name).alias("report"), F.col(label).cast("string").alias("label"),
                                F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value")) for m in measures]
    return union_batches(*counts)
