"""Path expressions: run names joined in order, and whole-name tests on paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEP = ","


def run_path(order: str, name: str) -> Column:
    """Aggregate: the group's ``name`` values ordered by ``order``, comma-joined."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(name).alias("n"))))
    return F.array_join(F.transform(pairs, lambda p: p["n"]), SEP)


def path_frequency_counts(paths: DataFrame, user: str = "user_pseudo_id") -> DataFrame:
    """Per path, distinct (user, start time of the last run). Two sequences of one user
    ending at the same instant with the same path count once."""
    return (paths.groupBy("event_seq")
            .agg(F.count_distinct(F.col(user), F.col("_last_ts")).alias("n")))


def _wrapped(path: str) -> Column:
    return F.concat(F.lit(SEP), F.col(path), F.lit(SEP))


def adjacent_pair(path: str, a: str, b: str) -> Column:
    """Whether whole names ``a`` and ``b`` are adjacent in a path, in either order.
    Wrapping in commas keeps ``view_item`` from matching ``view_item_list``."""
    w = _wrapped(path)
    return w.contains(f"{SEP}{a}{SEP}{b}{SEP}") | w.contains(f"{SEP}{b}{SEP}{a}{SEP}")


def first_whole_name(path: str, name: str) -> Column:
    """Offset of the first whole-name occurrence of ``name`` in the wrapped path, 0 if
    absent; only useful for comparing two names."""
    return F.instr(_wrapped(path), f"{SEP}{name}{SEP}")
