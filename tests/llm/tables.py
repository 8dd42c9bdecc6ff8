"""Small invented rows for the corpus operators' tests, and the odd rows that all must bear."""

import random

from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("source", T.StringType()), T.StructField("label", T.StringType()),
                     T.StructField("score", T.DoubleType()), T.StructField("node", T.LongType())])


def docs(spark, rows):
    """Documents from (doc_id, text[, source]); the other columns have names that operators use."""
    return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "web", "x", 0.5, 7) for r in rows], DOCS)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


def odd_rows():
    """NULLs, empty, blank and very long texts, repeated rows and repeated ids."""
    rng = random.Random(3)
    long = sentence(rng, 30_000)
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "one"), (5, long), (5, "two words"),
            (6, "é ñ 漢字 😀"), (None, None)]
