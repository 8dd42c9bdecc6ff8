"""Reports as tab-separated text with a header.

Fields holding a tab, a double quote or a line break are quoted, with inner quotes
doubled. A NULL is an empty field and an empty string is a quoted empty field, so the
two stay apart when the folder is read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_tsv(report: DataFrame, path: str, order: Sequence[Column] = ()) -> None:
    """Write a small report as one tab-separated file in ``path``, with rows in ``order``.

    Reports have one row per item or category, so one task can sort and write them. Merging
    the partitions of a sorted report would not do: on several machines Spark may merge them
    in another order.
    """
    one = report.repartition(1).sortWithinPartitions(*order) if order else report.coalesce(1)
    one.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)


# Stands in for a quoted empty field while reading; the parser would otherwise return
# the same value for it as for a NULL (an unquoted empty field).
_EMPTY_MARK = "\u0000"


def read_report_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report folder written by :func:`write_report_tsv`."""
    raw = (spark.read.schema(schema).options(**TSV_OPTIONS)
           .option("multiLine", "true").option("emptyValue", _EMPTY_MARK)
           .csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in raw.schema.fields])
