"""Mix sources to target weights, in whole blocks of documents dealt to output shards.

How a mix is drawn:

1. Each source gets a target size: its share by weight, at most
   ``max_repeats`` times what it holds; what a source cannot take is shared
   again among the others by weight.
2. A source's documents fall into blocks by a hash of their id. The target,
   counted in passes over the source, says how often each block is drawn: every
   block once per whole pass, then blocks in hash order until the rest is
   filled. The last block is taken document by document, from the shortest on.
3. The drawn blocks are dealt to output shards by a splitting tree. A node
   ranks its blocks by a random key and sends the first half left, the rest
   right. The halves' block counts per source then follow the multivariate
   hypergeometric distribution, and they add up exactly to the node's quota.
4. Each shard orders its own documents at random.

All random choices are hashes of ids and a seed, so a rerun gives the same mix.
The tables of sources and of blocks are small: a block holds up to some ten thousand
documents. Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.session import table_path

MIN_BLOCKS, BLOCK_ROWS = 256, 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn. The
    targets add up to all sizes together. A source whose share is above
    ``max_repeats`` times its size gets exactly that; the excess is shared by
    weight among the rest, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sources.withColumn("_weight", weight).withColumn("_cap", max_repeats * F.col("source_size"))
    # Sources reach their caps in the order of cap by weight, as the common level of size by weight rises.
    rising = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("_weight").over(onward)
    levelled = ranked.withColumn("_level", level)
    settled = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(everything)
    return levelled.withColumn("target", F.least(F.col("_cap").cast("double"), settled * F.col("_weight"))).drop("_weight", "_cap", "_level")


def deal_blocks(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to a table of drawn blocks by the splitting tree; ``shards`` is a power of two."""
    dealt = draws.withColumn("shard", F.lit(0))
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        key = F.xxhash64("source", "block", "copy", F.lit(seed), F.lit(level))
        rank = F.row_number().over(node.orderBy(key, "source", "block", "copy"))
        right = (2 * rank > F.count("*").over(node)).cast("int")
        dealt = dealt.withColumn("shard", 2 * F.col("shard") + right)
    return dealt


def plan_mix(documents: DataFrame, size: Column, source: str = "source", key: str = "doc_id", blocks: int | None = None,
             shards: int = 16, seed: int = 7, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``documents`` with what the mix takes of each.

    Adds ``size``, ``source_size``, ``target`` (both of the row's source) and
    ``draws``, an array with the output shard of every copy that the mix
    takes; it is empty for documents left out. Null is a source of its own,
    and a null or empty text has size 0. Rows with equal keys are ordered by
    nothing else, so equal rows are taken together or not at all.
    Columns that have the name of a result are replaced, others stay. Without ``blocks``, each source
    has so many that one holds about ``BLOCK_ROWS`` documents at most.
    """
    blocks = blocks or max(MIN_BLOCKS, 1 << (documents.count() // BLOCK_ROWS).bit_length())
    named = documents.withColumn("size", size).drop(*{"source_size", "target", "draws"} - {source, key})
    size = F.col("size")
    named = named.withColumns({"_source": F.col(source),
                                   "_block": F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(blocks))})
    in_block = named.groupBy("_source", "_block").agg(F.sum("size").alias("block_size"))
    totals = in_block.groupBy(F.col("_source").alias("source")).agg(F.sum("block_size").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats)
    start = F.sum("block_size").over(Window.partitionBy("_source").orderBy("_block")) - F.col("block_size")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    planned = (in_block.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
               .withColumn("passes", passes)
               .withColumn("wanted", F.col("target") - F.col("passes") * F.col("source_size") - start))
    copies = F.col("passes") + (F.col("wanted") > 0).cast("int")
    draws = planned.where(copies > 0).select(F.col("_source").alias("source"), F.col("_block").alias("block"),
                                             F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy"))
    shard_lists = deal_blocks(draws, shards, seed).groupBy("source", "block").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("block_draws"))
    plan = planned.join(shard_lists, planned["_source"].eqNullSafe(shard_lists["source"]) & (planned["_block"] == shard_lists["block"]), "left")
    inner = {"_source": "_plan_source", "_block": "_plan_block", "passes": "_passes", "wanted": "_wanted", "block_size": "_block_size", "block_draws": "_block_draws"}
    plan = plan.select(*[F.col(c).alias(name) for c, name in inner.items()], "source_size", "target")
    joined = named.join(plan, named["_source"].eqNullSafe(plan["_plan_source"]) & (named["_block"] == plan["_plan_block"]))

    edge = (F.col("_wanted") > 0) & (F.col("_wanted") < F.col("_block_size"))
    in_order = Window.partitionBy("_source", "_block").orderBy("size", F.xxhash64(key, F.lit(seed + 1)), key)  # short ones first, to come close
    before = F.sum("size").over(in_order) - F.col("size")
    partly = joined.where(edge).withColumn("_last", before + F.col("size") / 2 <= F.col("_wanted"))  # one block of each source at most
    chosen = joined.where(~edge).withColumn("_last", F.col("_wanted") > 0).unionByName(partly)
    taken = (F.col("_passes") + F.col("_last").cast("int")).cast("int")
    draws = F.slice(F.coalesce("_block_draws", F.array().cast("array<int>")), F.lit(1), taken)
    return chosen.withColumn("draws", draws).drop("_source", "_block", "_last", *inner.values())


def mix_sources(documents: DataFrame, size: Column, shards: int = 16, seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: one row for each copy taken, with its ``shard`` and ``copy``.

    Rows of a shard stand together in a random order. Options are those of
    ``plan_mix``, whose added columns come along.
    """
    planned = plan_mix(documents, size, shards=shards, seed=seed, **options)
    columns = [c for c in planned.columns if c not in ("draws", "shard", "copy")]
    rows = planned.select(*columns, F.posexplode("draws").alias("copy", "shard"))
    order = F.xxhash64(options.get("key", "doc_id"), "copy", F.lit(seed + 2))
    return rows.repartition("shard", F.pmod(order, F.lit(64))).sortWithinPartitions("shard", order)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    planned = plan_mix(sized, F.col("size"))
    return planned.select("doc_id", "size", "source_size", "target", (F.size("draws") * F.col("size")).alias("taken"))


def mix_corpus(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the training mix of what earlier stages kept."""
    return mix_sources(documents, word_count(F.col("text")))
