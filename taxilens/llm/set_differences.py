"""Links among many similar sets, found by how each differs from what is usual in its family.

Edited copies of one text share most of their elements, so any element brings nearly
all of them together, and comparing them pair by pair grows with the square of the family. But the
number of elements in which two sets differ is the same if both are replaced by their differences
from a third set. The third set here is the family's usual one: the elements that more than half of
its members hold. Differences from it are small, and mostly held by one member alone.

With sizes ``a`` and ``b``, and ``h`` elements that only one of the two sets holds, a similarity of ``percent``
means ``(100 + percent) * h <= (100 - percent) * (a + b)``. Let the ``excess`` of a set be ``(100 + percent)``
times its differences from the usual set, less ``(100 - percent)`` times its size. Then two sets link exactly if

    excess + other excess <= 2 * (100 + percent) * common differences

Sets whose excesses add up to zero or less are linked for certain, and all of these are linked with the family's
member of the least excess. Every other pair needs differences in common, and how many is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.components import connected_components
from taxilens.llm.storage import discard, stored


def mostly_shared(open_sets: DataFrame, percent: int) -> DataFrame:
    """The sets of which at least ``percent`` of the elements occur in sets of other groups; the rest link with none of them."""
    held = open_sets.select("class", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")).repartition("shingle")
    common = held.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    counts = held.join(common, "shingle", "left_semi").groupBy("class", "size").agg(F.count("*").alias("n")).where(100 * F.col("n") >= percent * F.col("size"))
    return open_sets.join(counts.select("class"), "class", "left_semi")


def families(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Add ``family`` to sets that share a signature (rows of ``signature`` and ``class``) with others, directly or through others."""
    rows = shared.select("signature", "class").join(sets.select("class"), "class", "left_semi").repartition("signature")
    lowest = rows.groupBy("signature").agg(F.min("class").alias("b"))
    names = connected_components(rows.join(lowest, "signature").select(F.col("class").alias("a"), "b").distinct())
    return sets.join(names.select(F.col("node").alias("class"), F.col("root").alias("family")), "class")


def differences(members: DataFrame, percent: int) -> DataFrame:
    """Replace the ``shingles`` of each set by its ``differences`` from the family's usual set, and add what follows from their number.

    ``least`` is the family's member of the least ``excess``; ``certain`` tells whether the set links with it by their excesses alone, and
    ``root`` is then that member's. At most twice a family's mean set size is usual.
    """
    sizes = members.groupBy("family").agg(F.count("*").alias("members"))
    held = members.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle").agg(F.count("*").alias("n"))
    usual = held.where("n > 1").join(sizes, "family").where("2 * n > members").groupBy("family").agg(F.collect_list("shingle").alias("usual"))
    both = members.join(usual, "family", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    rows = both.select("family", "class", "root", F.size("shingles").alias("size"),
                       F.concat(F.array_except("shingles", "usual"), F.array_except("usual", "shingles")).alias("differences"))
    rows = stored(rows.withColumn("excess", (100 + percent) * F.size("differences") - (100 - percent) * F.col("size")), "set-differences")
    least = rows.groupBy("family").agg(F.min(F.struct("excess", "class", "root")).alias("least"))
    certain = F.col("excess") + F.col("least.excess") <= 0
    return rows.join(least, "family").withColumn("certain", certain).withColumn("root", F.when(F.col("certain"), F.col("least.root")).otherwise(F.col("root")))


def pairs_with_common_differences(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of different groups in a family that may link, though not for certain.

    Each set's differences are ordered from rare to frequent. If two sets need ``t`` in common, the first common
    one is among all but the last ``t - 1`` of each. In a pair, the set of the lower excess needs at least as many as with a
    partner of its own excess. The other one is never linked for certain with the family's least.
    """
    unit = 2 * (100 + percent)
    names = ["family", "class", "root", "size", "excess", "certain"]
    held = rows.select(*names, F.col("least.excess").alias("least"), F.explode("differences").alias("shingle")).repartition("family", "shingle")
    common = held.groupBy("family", "shingle").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    lists = held.join(common.select("family", "shingle", "n"), ["family", "shingle"]).groupBy(*names, "least").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("own"))
    lists = stored(lists, "common-differences")

    def first(needed: str, prefix: str) -> DataFrame:
        kept = F.size("own") - F.greatest(F.lit(1), F.ceil(F.expr(needed) / unit)).cast("int") + 1
        columns = [F.col(c).alias(prefix + c) for c in names[1:]]
        return lists.where(kept > 0).select("family", *columns, F.size("own").alias(f"{prefix}own"), F.explode(F.slice("own", F.lit(1), kept)["shingle"]).alias("shingle"))

    lower = first("if(certain, excess - least, 2 * excess)", "")
    higher = first("excess + least", "other_").where("not other_certain")
    may_link = (F.expr("root != other_root and (excess < other_excess or excess = other_excess and class < other_class)")
                & (unit * F.least("own", "other_own") >= F.col("excess") + F.col("other_excess"))
                & (100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")))
    met = lower.join(higher, ["family", "shingle"]).where(may_link)
    return met.select(F.least("class", "other_class").alias("a"), F.greatest("class", "other_class").alias("b")).distinct()


def certain_links_and_pairs(open_sets: DataFrame, shared: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a``, ``b`` that hold for certain, and the pairs that are left to compare.

    ``open_sets`` has the ``class``, the ``root`` of the group found so far and the ``shingles`` of each set; ``shared`` the signatures
    that several sets have. Together they connect all sets that link and are in one family.
    """
    close = stored(mostly_shared(open_sets, percent), "mostly-shared")
    members = stored(families(close, shared), "families")
    discard(close)
    rows = stored(differences(members, percent), "differences")
    discard(members)
    links = rows.where("certain and class != least.class").select(F.least("class", "least.class").alias("a"), F.greatest("class", "least.class").alias("b"))
    return links, pairs_with_common_differences(rows, percent)
