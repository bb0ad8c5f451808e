"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.session import ensure_checkpoint_dir


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node is connected to: columns node and root.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller ones. This keeps the components and turns each into
    a star around its smallest node in a number of rounds that grows with the logarithm of
    its size. Nodes are numbers; edges with a null end and loops are ignored, so nodes that
    have only those are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("x") > F.col("y")))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("x").alias("node"), F.col("y").alias("root")).union(edges.select("y", "y").distinct())
        before = state
        both = edges.union(edges.select("y", "x"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.join(least, "x").where(F.col("y") > F.col("x")).select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        least = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(least, "x").where(F.col("y") != F.col("m")).select("y", "m").union(least)
        edges = small.toDF("x", "y").distinct().checkpoint()
