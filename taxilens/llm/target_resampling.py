"""Draw the documents that look most like a target corpus, with chance in proportion to the likeness.

Words and short runs of words are features, which fall into a fixed number of buckets by
their checksum. A bucket gains by how much more frequent it is in the target than in the documents.
A document's weight is the mean gain of its features, looked up in one array. Gumbel noise
from a hash of its key is added, so that the highest scores are a draw without replacement
by weight, and every run draws the same documents.

How many are drawn follows from the number of documents, so the score of the last one drawn has to
be found. Each task reports the median of its remaining keys. The median of these medians, weighted by
how many keys each task has left, cuts off at least a quarter of all keys on either side, and the side without the
wanted place is given up. Only the drawn documents are then sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.byte_batches import lower_ascii, run_bounds, text_slices
from taxilens.llm.storage import stored
from taxilens.session import table_path

BUCKETS = 10_000
FEW_KEYS = 1_000  # so many remaining keys are fetched and sorted instead of halved further
LONG_FEATURE = 64


def _checksum_steps() -> np.ndarray:
    """The CRC-32 of each single byte, as the byte-by-byte form of the checksum needs it."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


CHECKSUM_STEPS = _checksum_steps()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of bytes; all spans advance by one byte at a time."""
    order = np.argsort(starts - ends, kind="stable")  # the longest first, so that those still open stay together
    at, sizes = starts[order], (ends - starts)[order]
    state = np.full(len(at), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(-sizes, -LONG_FEATURE))
    for step in range(int(sizes[long]) if long < len(sizes) else 0):
        own = slice(long, int(np.searchsorted(-sizes, -step)))
        state[own] = CHECKSUM_STEPS[(state[own] ^ data[at[own] + step]) & 255] ^ state[own] >> 8
    state = ~state
    for k in range(long):
        state[k] = zlib.crc32(data[at[k]:at[k] + sizes[k]].tobytes())
    out = np.empty_like(state)
    out[order] = state
    return out


def text_features(column: pa.Array, max_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts after another: the buckets of their features, and features and words by text.

    Words are runs of digits, ASCII letters (A-Z in lower case) and all characters beyond ASCII. Features are the runs of
    1 to ``max_words`` successive words, joined by one space.
    """
    for _, _, data, offsets in text_slices(column):
        data = lower_ascii(data)
        chosen = (data >= 48) & (data <= 57) | (data >= 97) & (data <= 122) | (data >= 128)
        starts, ends, words = run_bounds(chosen, offsets)
        sizes, number = ends - starts, np.arange(len(starts))
        spaced = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
        spaced[np.arange(int(sizes.sum())) + np.repeat(number, sizes)] = data[chosen]
        ends = np.cumsum(sizes + 1) - 1
        starts, text = ends - sizes, np.repeat(np.arange(len(words)), words)
        found, owners = [], []
        for more in range(min(max_words, len(starts))):
            whole = text[:len(text) - more] == text[more:]
            found.append(checksums(spaced, starts[:len(starts) - more][whole], ends[more:][whole]) % np.uint32(buckets))
            owners.append(text[more:][whole])
        if not found:
            yield np.zeros(0, np.int64), np.zeros(len(words), np.int64), words
            continue
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        yield np.concatenate(found)[order].astype(np.int64), np.bincount(owner, minlength=len(words)), words


def bucket_counts(texts: DataFrame, text: str, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket, added up in each task first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in text_features(batch.column(0), max_words, buckets):
                total += np.bincount(found, minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], names=["bucket", "n"])

    rows = texts.select(F.col(text).alias("text")).mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out


def bucket_gains(target: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much more likely a bucket is in the target, rounded down."""
    buckets, wanted, given = len(target), float(target.sum()), float(documents.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (given + buckets) / ((s + 1.0) * (wanted + buckets))))
                     for t, s in zip(target.tolist(), documents.tolist(), strict=True)], np.int64)


def weigh_texts(documents: DataFrame, gains: np.ndarray, key: str, text: str, max_words: int) -> DataFrame:
    """Per document: ``doc``, ``n_features``, ``n_words`` and ``weight``, the mean gain rounded down."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            sizes, sums, words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for found, features, counts in text_features(batch.column(1), max_words, len(gains)):
                ends = np.cumsum(features)
                total = np.append(0, np.cumsum(gains[found]))
                sizes.append(features)
                sums.append(total[ends] - total[ends - features])
                words.append(counts)
            n = np.concatenate(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(np.concatenate(words)), pa.array(np.concatenate(sums) // np.maximum(n, 1))],
                                             names=["doc", "n_features", "n_words", "weight"])

    return documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(work, "doc long, n_features long, n_words long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousand times a Gumbel variate drawn from a hash of the key, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296))).cast("long")


def cutoff_key(keys: DataFrame, place: int) -> tuple[int, int]:
    """The ``place``-th smallest (from 1) of the pairs in the first two columns, both whole numbers without nulls."""
    first, second = keys.columns
    low = high = pivot = None

    def before(key: tuple[int, int]) -> Column:
        return (F.col(first) < key[0]) | ((F.col(first) == key[0]) & (F.col(second) < key[1]))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches]
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *table], axis=1)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        ends = [0, len(a)]
        if pivot:
            ends = [0, int(((a < pivot[0]) | ((a == pivot[0]) & (b < pivot[1]))).sum()), int(((a > pivot[0]) | ((a == pivot[0]) & (b > pivot[1]))).sum())]
            ends = [0, ends[1], len(a) - ends[2], len(a)]
        parts = [(k, hi - lo, a[(lo + hi - 1) // 2], b[(lo + hi - 1) // 2]) for k, (lo, hi) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if hi > lo]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "n", "a", "b"), map(int, p), strict=True)) for p in parts],
                                         pa.schema([(c, pa.int64()) for c in ("part", "n", "a", "b")]))

    while True:
        left = keys
        if low:
            left = left.where(~before(low) & ~((F.col(first) == low[0]) & (F.col(second) == low[1])))
        if high:
            left = left.where(before(high))
        found = left.mapInArrow(halves, "part long, n long, a long, b long").collect()
        sizes = [sum(r["n"] for r in found if r["part"] == k) for k in range(3)]
        side = 0
        if pivot:  # parts: before, at and after the pivot
            if sizes[0] < place <= sizes[0] + sizes[1]:
                return pivot
            if place <= sizes[0]:
                high = pivot
            else:
                low, place, side = pivot, place - sizes[0] - sizes[1], 2
        if sizes[side] <= FEW_KEYS:
            if low:
                left = left.where(~before(low) & ~((F.col(first) == low[0]) & (F.col(second) == low[1])))
            if high:
                left = left.where(before(high))
            return tuple(sorted(map(tuple, left.collect()))[place - 1])
        medians = sorted((r["a"], r["b"], r["n"]) for r in found if r["part"] == side)
        passed = 0
        for a, b, n in medians:
            passed += n
            if 2 * passed >= sizes[side]:
                pivot = (a, b)
                break


def resample(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = BUCKETS, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` of a hundred (rounded
    down) are drawn. They have the highest scores, equal ones in order of their keys, and get ranks from 1; all others have none.
    Keys are whole numbers. Repeated rows count and are drawn one by one. A row without key is weighed but has no score and is never
    drawn. Null texts and texts without words have no features and weight 0. Without documents there is no
    result, and an empty target makes rare features weigh most. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(target, target_text, max_words, buckets), bucket_counts(documents, text, max_words, buckets))
    weighed = weigh_texts(documents, gains, key, text, max_words)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc"), seed)).withColumn("behind", -F.col("score")), "resampling-scores")
    long_enough = F.col("doc").isNotNull() & (F.col("n_words") >= min_words)
    count = scored.where(long_enough).count() * percent // 100
    columns = [F.col("doc").alias("doc_id"), "n_features", "weight", "score"]
    if not count:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    behind, doc = cutoff_key(scored.where(long_enough).select("behind", "doc"), count)
    drawn = long_enough & ((F.col("behind") < behind) | ((F.col("behind") == behind) & (F.col("doc") <= doc)))
    ranked = ranks(scored.where(drawn), ["behind", "doc"]).withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked).select(*columns, "rank")


def ranks(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 1 in the given order, without bringing the rows into one task."""
    numbered = stored(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_at", 33)
    sizes = sorted(numbered.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for at, count in sizes:
        starts.append((at, total))
        total += count
    before = rows.sparkSession.createDataFrame(starts, "part long, before long")
    place = F.col("before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return numbered.withColumn("part", part).join(F.broadcast(before), "part").select(*rows.columns, place.alias("rank"))


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return resample(documents, spark.read.parquet(table_path(folder, "benchmark")).select("text"), seed=2024)
