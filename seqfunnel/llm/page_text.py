"""The main text of web pages, found by removing each site's template.

Pages are split into text blocks and the boxes (element subtrees) around them. A box that
recurs beside different articles of its host is part of the site's template: a menu, a header, a
notice. Spark counts the boxes' hashes per host and the blocks inside such boxes are dropped.
Copies of one page count once, as their boxes recur with the article. Boxes whose names say what
they are (``nav``, ``class="ad"``) go on any page, so that a host with few pages is cleaned too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqfunnel.llm.common import Workspace, read_table, text_or_empty
from seqfunnel.llm.page_parts import Page
from seqfunnel.operators.lookup import join_groups

# A box belongs to the template if it stands beside this many different articles of its host.
TEMPLATE_ARTICLES = 3

_BLOCKS = "array<struct<text string, boxes array<int>>>"


def _placed(parts: list[tuple[str, list[int]]]) -> tuple[list[int], list[dict]]:
    """The boxes of a page, and its blocks with their boxes' places in that list. Neighbours in the
    same boxes stay or go together, so they make one block."""
    places = {box: i for i, box in enumerate(dict.fromkeys(box for _, boxes in parts for box in boxes))}
    return list(places), [{"text": " ".join(text for text, _ in run), "boxes": [places[box] for box in boxes]}
                          for boxes, run in groupby(parts, lambda part: part[1])]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("boxes", pa.list_(pa.int32()))]))
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        pages = [Page(source.as_py()) for source in batch.column("html")]
        placed = [_placed(page.parts()) for page in pages]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(range(row, row + len(pages)), pa.int64()),
             pa.array([page.article_hash() for page in pages], pa.int64()),
             pa.array([boxes for boxes, _ in placed], pa.list_(pa.int64())), pa.array([blocks for _, blocks in placed], kind)],
            names=["page_id", "url", "host", "row", "article", "boxes", "blocks"])
        row += len(pages)


def main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    The text is the article's blocks in page order, joined by one space, with character
    references decoded; it is empty if there is none. A NULL html counts as empty, pages without
    a url as one host. Ids and urls may be NULL or repeat.
    """
    work = Workspace(spark, "page-text")
    host = F.lower(F.regexp_extract(text_or_empty("url"), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), text_or_empty("html").alias("html"))
    types = {name: rows.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    split = work.save(rows.mapInArrow(_split, f"page_id {types['page_id']}, url {types['url']}, host string, "
                                      f"row long, article long, boxes array<long>, blocks {_BLOCKS}"))
    boxes = split.select("host", "row", "article", F.posexplode("boxes").alias("place", "box"))
    template = work.save(
        boxes.groupBy("host", "box", "article").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host", "box").agg(F.count(F.lit(1)).alias("articles"), F.sum("n").alias("n"))
        .where(F.col("articles") >= TEMPLATE_ARTICLES))
    found = (join_groups(boxes.select("host", "row", "place", "box"), template, ["host", "box"], "n")
             .groupBy("row").agg(F.collect_list("place").alias("template")))
    kept = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.arrays_overlap(b["boxes"], F.col("template")))
    # Pages whose blocks stand in no box have nothing to lose, so their texts needn't be shuffled.
    whole = split.where(F.size("boxes") == 0).select("page_id", "url", F.col("blocks.text").alias("texts"))
    cleaned = (split.where(F.size("boxes") > 0).join(found, "row", "left")
               .select("page_id", "url", kept["text"].alias("texts")))
    return (whole.unionByName(cleaned).select("page_id", "url", F.array_join("texts", " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return main_text(spark, read_table(spark, data_dir, "pages"))
