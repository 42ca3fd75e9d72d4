"""Groups of near-copies: an exact similarity join on word shingles by partition signatures.

Two texts link when the Jaccard similarity of their sets of five-word shingles
is at least a threshold. The join never compares all texts:

1. Texts with equal sets form a class, and only classes are compared.
2. Set sizes fall into bands, each twice as wide as the one before. At the
   threshold, two sets of a band differ in at most ``k`` shingles. The domain of
   shingles is cut into ``k + 1`` parts; differences touch at most ``k`` of them,
   so the sets agree on a whole part. A signature is the hash of a set's
   shingles in one part. A set that may link with a larger one of the next band
   takes the signatures of that band too.
3. In practice about a third of the parts agree even at the threshold, so the
   first ``PARTS`` parts suffice: linked sets share about fourteen of them at the
   threshold, and the more, the higher their similarity. Small
   sets have fewer parts, and cut the domain in several ways to get as many.
4. Sets that share a signature are compared exactly with a few centers of
   the signature.
5. Of the sets that are then still apart, each is replaced by its differences from the
   shingles usual among those it shares signatures with (see ``set_differences``). Only sets that have
   enough differences in common are compared pair by pair.

Hot groups of near-copies thus cost one comparison per member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.llm.byte_batches import SpanHasher, lower_ascii, mix, text_slices, word_bounds
from taxilens.llm.components import connected_components
from taxilens.llm.set_differences import certain_links_and_pairs
from taxilens.llm.storage import discard, stored
from taxilens.session import table_path

PARTS = 40
CENTERS = 2


def shingle_sets(column: pa.Array, width: int, hasher: SpanHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; words are compared with A-Z in lower case.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle, a text without words none.
    """
    for _, _, data, offsets in text_slices(column):
        data = lower_ascii(data)
        starts, ends, counts = word_bounds(data, offsets)
        words = hasher.spans(hasher.prefix(data), starts, ends)
        rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            rolled = mix(rolled + words[k:k + len(rolled)] + np.uint64(k))
        at = 0
        for count in counts.tolist():
            if count >= width:
                yield np.unique(rolled[at:at + count - width + 1])
            elif count:
                value = np.zeros(1, np.uint64)
                for word in words[at:at + count]:
                    value = mix(value * np.uint64(3) + word)
                yield value
            else:
                yield np.zeros(0, np.uint64)
            at += count


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts; two sets of the threshold's similarity share some."""
    if not len(shingles):
        return shingles
    band = len(shingles).bit_length()  # sizes from 2 ** (band - 1) to 2 ** band - 1
    bands = [band, band + 1] if len(shingles) * 100 >= percent << band else [band]
    out = []
    for b in bands:
        parts = 1 + 2 * ((1 << b) - 1) * (100 - percent) // (100 + percent)
        for cut in range(-(-PARTS // parts)):
            drawn = mix(shingles + np.uint64(cut))
            part = (drawn >> np.uint64(33)) % np.uint64(parts)
            chosen = part < PARTS
            sums = np.zeros(min(parts, PARTS), np.uint64)
            np.add.at(sums, part[chosen].astype(np.int64), drawn[chosen])
            found = np.flatnonzero(sums)
            out.append(mix(sums[found] + (found.astype(np.uint64) << np.uint64(16)) + np.uint64(b << 8 | cut)))
    return np.concatenate(out)


def _longs(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def text_signatures(documents: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document: ``doc``, ``n_shingles``, ``class`` (hash of the set) and ``signatures``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            sizes, classes, found = [], [], []
            for shingles in shingle_sets(batch.column(1), width, hasher):
                sizes.append(len(shingles))
                classes.append(mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True))[0])
                found.append(signatures(shingles, percent))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(classes, np.uint64).view(np.int64)), _longs(found)],
                                             names=["doc", "n_shingles", "class", "signatures"])

    return documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
        work, "doc long, n_shingles long, class long, signatures array<long>")


def text_shingles(documents: DataFrame, width: int) -> DataFrame:
    """Columns ``class`` and ``text`` become ``class`` and ``shingles``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _longs(list(shingle_sets(batch.column(1), width, hasher)))], names=["class", "shingles"])

    return documents.select("class", "text").mapInArrow(work, "class long, shingles array<long>")


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the smallest key reachable by links, the document's
    own included; ``class_id`` the smallest key with the same set of shingles.
    Null texts and texts without words have no shingles and link with nothing.
    Keys are whole numbers that name documents; rows that repeat a key count
    as one document and each get its row.
    """
    signed = stored(text_signatures(documents, key, text, width, percent), "signatures")
    members = signed.where("n_shingles > 0").groupBy("class").agg(F.min("doc").alias("first_doc"))

    rows = signed.select("class", F.col("n_shingles").alias("size"), F.explode("signatures").alias("signature")).repartition("signature")
    buckets = rows.groupBy("signature").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    shared = stored(rows.join(buckets.select("signature"), "signature").distinct(), "shared-signatures")
    wanted = shared.select("class").distinct().join(members.select("class", "first_doc"), "class")
    texts = documents.select(F.col(key).cast("long").alias("first_doc"), F.col(text).alias("text")).join(wanted, "first_doc")
    sets = stored(text_shingles(texts.dropDuplicates(["class"]), width), "shingle-sets")
    slim = stored(signed.select("doc", "n_shingles", "class"), "classes")
    members = slim.where("n_shingles > 0").groupBy("class").agg(F.min("doc").alias("first_doc"))
    discard(signed)

    links = compare_within(shared, sets, percent)
    discard(shared, sets)
    roots = connected_components(links)
    named = members.join(roots, members["class"] == roots["node"], "left").withColumn("root", F.coalesce("root", "class"))
    smallest = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = named.join(smallest, "root").select("class", "component_id", F.col("first_doc").alias("class_id"))
    found = slim.select("doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class")).join(named, "class", "left")
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"),
                        F.coalesce("class_id", "doc").alias("class_id"))


def compare_within(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every pair of linked sets which share a signature.

    First the sets of every signature's bucket are compared with a few centers
    of the bucket. Sets that are then still in different groups are compared by how
    they differ from what is usual among those they share signatures with.
    """
    def alike(size: str, other: str) -> Column:
        return 100 * F.least(size, other) >= percent * F.greatest(size, other)

    center = F.struct("class", "size")
    centers = shared.groupBy("signature").agg(F.array(*[F.min_by(center, F.xxhash64("class", F.lit(turn))) for turn in range(CENTERS)]).alias("centers"))
    pairs = shared.join(centers, "signature").select("class", "size", F.explode(F.array_distinct("centers")).alias("center"))
    pairs = pairs.where("class != center.class").where(alike("size", "center.size")).select(
        F.least("class", "center.class").alias("a"), F.greatest("class", "center.class").alias("b")).distinct()
    near = stored(compare_sets(pairs, sets, percent), "compared-with-centers")
    links = near.where("linked").select("a", "b")

    roots = connected_components(links)
    rows = shared.join(roots, shared["class"] == roots["node"], "left").select("signature", "class", "size", F.coalesce("root", "class").alias("root"))
    rows = rows.repartition("signature")
    apart = rows.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("signature")
    open_sets = stored(sets.join(rows.join(apart, "signature").select("class", "root").distinct(), "class"), "open-sets")
    certain, pairs = certain_links_and_pairs(open_sets, shared, percent)
    pairs = stored(pairs.join(near.select("a", "b"), ["a", "b"], "left_anti"), "pairs-to-compare")
    discard(open_sets)
    compared = stored(compare_sets(pairs, sets, percent), "compared-pairs").where("linked").select("a", "b")
    return links.unionByName(certain).unionByName(compared)


def compare_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``linked`` to pairs of classes: whether the sets reach the threshold, exactly."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    linked = 100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)
    return pairs.join(left, "a").join(right, "b").select("a", "b", linked.alias("linked"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies of every document."""
    return similar_groups(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))


def keep_one_per_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: of each group of near-copies, the document with the smallest id stays, in one row."""
    groups = similar_groups(documents)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").select(documents.columns).dropDuplicates(["doc_id"])
