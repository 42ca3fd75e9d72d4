"""Connected components of an edge table, without bringing edges to the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (long columns ``a``, ``b``) the smallest node it is connected to.

    Returns ``node`` and ``root``; a root has itself. Alternates two steps
    until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour. Chains shrink by halves, and the
    minimum of a node with very many neighbours combines before the shuffle.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    pairs, before = _stored(_by_first(pairs))
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs, after = _stored(_by_first(_smallest(large.where("a > b")).select(F.inline(small)).where("a > b")))
        if after == before:
            break
        before = after
    leaves = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _by_first(pairs: DataFrame) -> DataFrame:
    """Distinct pairs, those with the same ``a`` together: what follows needs no other shuffle."""
    return pairs.repartition("a").dropDuplicates(["a", "b"])


def _smallest(pairs: DataFrame) -> DataFrame:
    """Add to each distinct pair the smallest of ``a`` and all its neighbours."""
    pairs = _by_first(pairs)
    low = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(low, "a").withColumn("low", F.least("a", "low"))


def _stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The pairs written down, and a digest that tells whether they changed."""
    pairs = stored(pairs, "component-edges")
    digest = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return pairs, tuple(digest)
