"""Connected components of a graph of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import discard, work_path


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the nodes 0 to ``size`` - 1, the smallest node that the links ``a``-``b`` reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of each node of ``links`` (long columns a and b) that isn't its own root.

    Large-star and small-star steps take turns: each links a node's neighbours to the
    smallest of them, until every component is a star.  Only grouped minima and joins on
    the node are used, so a node with very many links is split like any skewed key.
    Every round is written to the shared folder, which cuts the lineage; the round before
    it is removed then.
    """
    spark = links.sparkSession
    path, state = work_path(spark, "links"), None
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().write.parquet(path)
    while True:
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lower, "a").select(F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("x"))
        after = work_path(spark, "links")
        small.select("x.a", F.col("x.root").alias("b")).filter("a <> b").distinct().write.parquet(after)
        discard(spark, path)
        path = after
