"""Remove runs of sentences that occur earlier in a corpus.

A run starts at every sentence of a text and ends with the sentence that brings it to ``size`` words. So
one long sentence is a run, and a few short ones, which many texts share by chance, are none. Of equal runs the first stays,
by document key and then by place; the sentences of all others go. Runs are
compared by 64-bit hashes of their sentences' bytes; white space between sentences does not count.

A sentence ends with a line, with a mark such as ``.`` or ``?`` before white space,
closing quotes and brackets included, or with a mark of a script that puts no space after it.
Chinese and Japanese characters count as a word each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.byte_batches import SpanHasher, mix, text_slices
from taxilens.llm.repeated_passages import merge_ranges, without_ranges
from taxilens.llm.storage import stored
from taxilens.session import table_path

RUN_WORDS = 15
ENDS = (".", "!", "?", "…", "؟", "۔")
CLOSERS = ('"', "'", ")", "]", "}", "”", "’", "»")
SPACELESS_ENDS = ("。", "！", "？", "।")


def last_bytes(data: np.ndarray, characters: tuple[str, ...]) -> np.ndarray:
    """Where one of the characters ends."""
    out = np.zeros(len(data), bool)
    for code in (c.encode() for c in characters):
        here = data[len(code) - 1:] == code[-1]
        for k, byte in enumerate(code[:-1]):
            here &= data[k:len(data) - len(code) + 1 + k] == byte
        out[len(code) - 1:] |= here
    return out


def sentence_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every sentence without white space around it, and how many each text has."""
    at = np.arange(len(data))
    text_start = np.repeat(offsets[:-1], np.diff(offsets))
    space = (data == 32) | ((data >= 9) & (data <= 13))
    closing = last_bytes(data, CLOSERS)
    for size in {len(c.encode()) for c in CLOSERS} - {1}:
        ends = np.flatnonzero(last_bytes(data, tuple(c for c in CLOSERS if len(c.encode()) == size)))
        for back in range(1, size):
            closing[ends - back] = True
    before = np.maximum.accumulate(np.where(closing, -1, at)) if len(data) else at
    ended = last_bytes(data, ENDS)[before] & (before >= text_start)
    cut = data == 10
    cut[1:] |= space[1:] & ended[:-1]
    spaceless = last_bytes(data, SPACELESS_ENDS)
    # A closing quote still belongs to the sentence before it.
    cut |= (spaceless[before] & (before >= text_start)) & ~np.append(closing[1:], False)

    solid = np.flatnonzero(~space)
    cuts = np.concatenate([[0], np.cumsum(cut)])[solid]
    text = text_start[solid]
    first = np.ones(len(solid), bool)
    first[1:] = (cuts[1:] != cuts[:-1]) | (text[1:] != text[:-1])
    starts = solid[first]
    ends = solid[np.append(first[1:], True)[:len(solid)]] + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def words_before(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many words begin before each byte, and in all; a sentence begins a word."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~space
    begins[1:] &= space[:-1]
    begins[starts] = True
    begins |= (data >= 0xE4) & (data <= 0xE9)
    begins[:-1] |= (data[:-1] == 0xE3) & (data[1:] > 0x80)
    return np.concatenate([[0], np.cumsum(begins)])


def sentence_runs(rows: DataFrame, size: int) -> DataFrame:
    """All runs of the texts: ``run`` (their hash), ``doc``, ``row`` and the bytes from ``start`` to ``end``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2)):
                starts, ends, counts = sentence_bounds(data, offsets)
                if not len(starts):
                    continue
                hashes = hasher.spans(hasher.prefix(data), starts, ends)
                words = words_before(data, starts)
                text = np.repeat(np.arange(end - first), counts)
                last = np.searchsorted(words[ends], words[starts] + size)
                inside = np.flatnonzero(np.append(text, -1)[last] == text)
                last, text = last[inside], text[inside]
                rolled = np.zeros(len(inside), np.uint64)
                for k in range(int((last - inside).max(initial=-1)) + 1):
                    longer = np.flatnonzero(last - inside >= k)
                    rolled[longer] = mix(rolled[longer] + hashes[inside[longer] + k] + np.uint64(k))
                # White space after a run goes with it.
                after = np.minimum(np.append(starts, len(data))[last + 1], offsets[text + 1])
                docs, numbers = (batch.column(k).take(pa.array(first + text)) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(rolled.view(np.int64)), docs, numbers, pa.array((starts[inside] - offsets[text]).astype(np.int32)),
                    pa.array((after - offsets[text]).astype(np.int32))], names=["run", "doc", "row", "start", "end"])

    return rows.select("doc", "row", "text").mapInArrow(work, "run long, doc long, row long, start int, end int")


def remove_repeated_sentences(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = RUN_WORDS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` lists the removed byte ranges, ``kept`` is the rest of the text. A
    null text counts as empty. Texts of fewer than ``size`` words have no run and stay as they are.
    Rows that are the same in key and text repeat each other, and one of them stays.
    """
    # Numbers are only the same in each later pass once they are written.
    rows = stored(documents.select(F.col(key).cast("long").alias("doc"), F.monotonically_increasing_id().alias("row"),
                                   F.coalesce(F.col(text), F.lit("")).alias("text")), "numbered-texts")
    runs = stored(sentence_runs(rows, size), "sentence-runs")
    place = F.struct("doc", "row", "start")
    firsts = stored(runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-runs")
    # Repeated runs grow with the documents, so they are never sent to all workers.
    later = runs.join(firsts.hint("merge"), "run").where(place != F.col("first"))
    spans = stored(later.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "repeated-sentences")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data, merged = value.as_py().encode(), merge_ranges(ranges.as_py() or [])
                sizes.append(len(data))
                removed.append(merged)
                kept.append(without_ranges(data, merged).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_bytes", "removed", "kept"])

    return rows.join(spans.hint("merge"), "row", "left").select("doc", "text", "spans").mapInArrow(
        work, "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept string")


def document_sentence_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated sentences takes from every document, and a digest of what it leaves."""
    cut = remove_repeated_sentences(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
