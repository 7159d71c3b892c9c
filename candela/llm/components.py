"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked with, for every id but the roots.

    ``links`` has two number columns, ``a`` and ``b``.  Every round links larger
    neighbours to the smallest one, until each component is a star: no id but a root has
    links to larger ones, and none has links to two smaller ones.  Only minima are
    gathered, so a node with very many links needs no task of its own.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while True:
        ends = edges.select(F.explode(F.array(F.struct("a", F.lit(1).alias("above"), F.lit(0).alias("below")),
                                              F.struct(F.col("b").alias("a"), F.lit(0).alias("above"), F.lit(1).alias("below")))).alias("e"))
        ends = ends.groupBy("e.a").agg(F.sum("e.above").alias("above"), F.sum("e.below").alias("below"))
        if not ends.where("above > 1 or above > 0 and below > 0").count():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        stars = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(stars.select("e.*").where("a <> b").distinct(), "links")
