"""Connected components of an edge table by alternating star rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import stored, with_group_value


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``edges`` (``a``, ``b`` long).

    Each round hangs the neighbours of every id on the smallest of them, first the
    larger neighbours, then the smaller ones, until every component is one star.
    Ids with very many neighbours are spread over tasks.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.where("a <> b").distinct(), "edges")
    mark = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = with_group_value(both.withColumn("m", F.col("b")).select("a", "b", "m"), "a",
                                 F.min("m"), "m")
        large = (
            least.where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .where("a <> b").distinct()
        )
        under = with_group_value(large.withColumn("m", F.col("b")), "a", F.min("m"), "m")
        small = (
            under.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b").distinct()
        )
        pairs = stored(small, "edges")
        now = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_distinct("a")
        ).first()
        if now == mark and now[0] == now[2]:
            break
        mark = now
    stars = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
    centres = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.unionAll(centres)
