"""Mixing sources to target weights by Poisson replication.

A source that should make up a share w of the mix and holds n of N documents repeats each of
them N * w / n times on average. Every document draws its own number of copies from a Poisson
distribution with that mean: a hash of the document gives a number between 0 and 1, and the
inverse of the distribution turns it into a count. No document needs to know of any other, so a
source that holds a third of all rows is spread over all tasks. Only DataFrame expressions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqfunnel.llm.common import read_table, text_hash
from seqfunnel.operators.lookup import broadcast_if_small

SEED = 17
# Target shares follow the source sizes to this power: 1 keeps them, 0 makes all equal.
SMOOTHING = 0.5


def smoothed_weights(docs: DataFrame, power: float = SMOOTHING) -> DataFrame:
    """(source, weight): each source's number of documents to ``power``."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def _uniform(seed: int, *values: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / F.lit(float(1 << 53))


def repetition_tables(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """(source, rate, steps): steps holds P(copies <= k) for k = 0, 1, ... up to where it is 1
    but for rounding."""
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    known = (sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]))
             .select(sizes["source"], "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
                     .cast("double").alias("weight")))
    n_docs, all_weights = known.agg(F.sum("n"), F.sum("weight")).first()
    rates = known.select("source", (F.lit(float(n_docs or 0)) * F.col("weight")
                                    / F.lit(float(all_weights or 1)) / F.col("n")).alias("rate"))
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 40).cast("int")
    ordered = Window.partitionBy("source").orderBy("k")
    log_p = (F.col("k") * F.log("rate") - F.col("rate")
             - F.sum(F.log(F.greatest("k", F.lit(1)))).over(ordered))
    return (rates.where("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("k"))
            .withColumn("p", F.exp(log_p)).withColumn("reached", F.sum("p").over(ordered))
            .groupBy("source", "rate").agg(F.array_sort(F.collect_list("reached")).alias("steps")))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = SEED,
                copy_column: str | None = None) -> DataFrame:
    """``docs`` with every row repeated 0, 1, 2, ... times so that sources reach their weights,
    in an order fixed by the seed over the whole result.

    ``weights`` has one row per source: source, weight (relative; missing, NULL or negative
    counts as 0 and removes the source). A NULL source is a source of its own. Weights are
    shares of documents, and the result has about as many rows as the sources named.
    ``copy_column`` numbers the copies of a row from 0. Equal rows are copied equally often.
    """
    columns = docs.columns
    tables = broadcast_if_small(repetition_tables(docs.select("source"), weights).select(
        F.struct("source").alias("__source"), F.col("steps").alias("__steps")))
    u = _uniform(seed, F.col("doc_id"), text_hash())
    copies = F.size(F.filter("__steps", lambda reached: reached <= F.col("__u")))
    drawn = (docs.withColumn("__key", F.struct("source"))
             .join(tables, F.col("__key") == F.col("__source"))
             .withColumn("__u", u).withColumn("__n", copies).where("__n > 0")
             .withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)))
             .withColumn("__order", F.xxhash64(F.lit(seed + 1), "doc_id", text_hash(), "__copy")))
    extra = [F.col("__copy").alias(copy_column)] if copy_column else []
    return (drawn.select(*columns, *extra, "__order").repartition("__order")
            .sortWithinPartitions("__order").drop("__order"))


def mix_by_smoothed_size(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` mixed so that large sources weigh less than their size and small ones more."""
    return mix_sources(docs, smoothed_weights(docs))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed to the square roots of its source sizes; copies are numbered."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, smoothed_weights(docs), copy_column="copy")
