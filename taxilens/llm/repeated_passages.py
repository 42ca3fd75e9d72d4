"""Remove passages that occur more than once in a corpus, to the byte.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else, in another document or the same one. All whole texts count.

1. Every window of ``length`` bytes has an anchor: the smallest hash among its
   shorter strings. Equal windows have equal anchors. Successive windows with
   one anchor form a run.
2. Only anchors that occur again can hide a repeat. Copies of a run count once,
   and all their windows repeat.
3. Where a repeated anchor has differing runs, these are brought together, and a breadth-first search on their Burrows-Wheeler transform
   finds the exact windows that repeat (``suffix_intervals``).
4. The repeated windows of each run are cut out of every document that has it.

A task holds all distinct runs of one anchor, a few hundred bytes each, and at
least ``BATCH_BYTES`` of runs; exact copies never add to that. Anchors with more than
``GROUP_BYTES`` of distinct runs are not brought together: the hashes of their single windows are
counted instead, which Spark deals out over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.llm.byte_batches import SpanHasher, text_slices
from taxilens.llm.storage import discard, stored
from taxilens.llm.suffix_intervals import repeated_starts
from taxilens.session import materialize, table_path

LENGTH = 400
SHORT_LENGTH = 200  # about forty words
ANCHOR_BYTES = 64
SLICE_BYTES = 128 << 10  # some thirty arrays of 8 bytes for each byte of a slice stay small
BATCH_BYTES = 1 << 20
GROUP_BYTES = 4 << 20
RUN_SCHEMA = "doc long, start int, windows int, anchor long, content long, twice boolean"


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1:width - 1 + n])


def anchored_runs(documents: DataFrame, length: int) -> DataFrame:
    """Runs of windows with one anchor: where they start, how many windows, anchor and content hash.

    ``twice`` tells that the anchor's string stands at more than one place in
    the run, which may then repeat within itself.
    """
    inner = min(ANCHOR_BYTES, length)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                if len(data) < length:
                    continue
                sums, at = hasher.prefix(data), np.arange(len(data) - inner + 1)
                hashes = hasher.spans(sums, at, at + inner)
                low_bits = np.uint64(max(24, len(data).bit_length()))  # hold the place, so that of equal hashes the first counts
                places = window_minimum(hashes >> low_bits << low_bits | at.astype(np.uint64), length - inner + 1)
                places = (places & ((np.uint64(1) << low_bits) - np.uint64(1))).astype(np.int64)
                anchors = hashes[places]
                at = np.arange(len(anchors))
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchors)]
                inside = offsets[row + 1] - at >= length
                edge = np.ones(len(anchors) + 1, bool)
                edge[1:-1] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
                starts = np.flatnonzero(edge[:-1] & inside)
                ends = np.flatnonzero(edge[1:] & inside) + 1
                moves = np.cumsum(np.diff(places, prepend=places[:1]) != 0)
                content = hasher.spans(sums, starts, ends + length - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[first + row[starts]], pa.int64(), from_pandas=True), pa.array((starts - offsets[row[starts]]).astype(np.int32)),
                    pa.array((ends - starts).astype(np.int32)), pa.array(anchors[starts].view(np.int64)), pa.array(content.view(np.int64)),
                    pa.array(moves[ends - 1] != moves[starts])], names=["doc", "start", "windows", "anchor", "content", "twice"])

    return documents.mapInArrow(work, RUN_SCHEMA)


def run_texts(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each run, read from the document named beside it, and where it stands."""
    places = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "anchor", "content", "wide")).alias("runs"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted, doc in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist(), strict=True):
                data, wanted = text.as_py().encode(), wanted.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([x["anchor"] for x in wanted], pa.int64()), pa.array([x["content"] for x in wanted], pa.int64()),
                    pa.array([data[x["start"]:x["start"] + x["windows"] + length - 1] for x in wanted], pa.binary()),
                    pa.array([x["wide"] for x in wanted], pa.bool_()), pa.array([doc] * len(wanted), pa.int64()),
                    pa.array([x["start"] for x in wanted], pa.int32())], names=["anchor", "content", "bytes", "wide", "doc", "start"])

    texts = documents.dropDuplicates(["doc"]).join(places, "doc").select("text", "runs", "doc")
    return texts.mapInArrow(work, "anchor long, content long, bytes binary, wide boolean, doc long, start int")


def repeated_windows(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Ranges of repeated windows inside runs, ``low`` to ``high`` exclusive, compared within each anchor.

    With ``keep_first``, a window's first place by document and position is no repeat.
    """
    def search(contents: list[int], pieces: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(x) + 1 for x in pieces])
        symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.uint16) + 1
        ends = np.cumsum(sizes)
        symbols[ends - 1] = 0
        marked = np.concatenate([[False], repeated_starts(symbols, length, keep_first), [False]])
        low, high = np.flatnonzero(marked[1:] & ~marked[:-1]), np.flatnonzero(marked[:-1] & ~marked[1:])
        piece = np.searchsorted(ends, low, side="right")
        begin = (ends - sizes)[piece]
        return pa.RecordBatch.from_arrays([pa.array(np.array(contents, np.int64)[piece]), pa.array((low - begin).astype(np.int32)),
                                           pa.array((high - begin).astype(np.int32))], names=["content", "low", "high"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents, pieces, size, anchor = [], [], 0, None
        for batch in batches:
            for own, content, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if own != anchor and size >= BATCH_BYTES:
                    yield search(contents, pieces)
                    contents, pieces, size = [], [], 0
                anchor = own
                contents.append(content)
                pieces.append(data)
                size += len(data)
        if pieces:
            yield search(contents, pieces)

    ordered = texts.select("anchor", "content", "bytes", "doc", "start").repartition("anchor").sortWithinPartitions("anchor", "doc", "start")
    return ordered.mapInArrow(work, "content long, low int, high int")


def counted_windows(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """What ``repeated_windows`` gives, from the hash of every single window."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for content, value, doc, start in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                data = np.frombuffer(value.as_py(), np.uint8)
                at = np.arange(len(data) - length + 1)
                hashes = hasher.spans(hasher.prefix(data), at, at + length)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), content, np.int64)), pa.array(at.astype(np.int32)),
                                                  pa.array(np.full(len(at), doc, np.int64)), pa.array((at + start).astype(np.int32))],
                                                 names=["window", "content", "at", "doc", "place"])

    windows = texts.select("content", "bytes", "doc", "start").mapInArrow(work, "window long, content long, at int, doc long, place int")
    counts = windows.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place")).alias("first"))
    again = materialize(counts.where("n > 1").select("window", "first"), "repeated-windows")
    found = windows.join(again.hint("merge"), "window")
    if keep_first:
        found = found.where(F.struct("doc", "place") != F.col("first"))
    stretch = F.col("at") - F.row_number().over(Window.partitionBy("content").orderBy("at"))
    return found.select("content", "at", stretch.alias("stretch")).groupBy("content", "stretch").agg(
        F.min("at").alias("low"), (F.max("at") + 1).alias("high")).drop("stretch")


def repeated_spans(documents: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """Per ``doc`` the sorted byte ranges that repeat; ranges may overlap. ``documents``: ``doc`` and ``text``.

    With ``keep_first``, the first copy of every string of ``length`` bytes is no repeat: that in the document with the smallest number.
    """
    runs = stored(anchored_runs(documents, length), "anchored-runs")
    # Most anchors occur once. Counting them alone moves few bytes, and all later steps are left with the runs of the others.
    again = runs.groupBy("anchor").agg(F.count("*").alias("total"), F.max("twice").alias("twice")).where("total > 1 or twice").select("anchor")
    shared = stored(runs.drop("twice").join(stored(again, "repeated-anchors").hint("merge"), "anchor"), "repeated-runs")
    discard(runs)
    kinds = shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "windows")).alias("place"))
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), (F.sum(F.col("place.windows") + length - 1) > GROUP_BYTES).alias("wide"))
    found = materialize(kinds.join(groups, "anchor").select("anchor", "content", "copies", "kinds", "wide", "place.*"), "distinct-runs")
    whole = found.where("copies > 1").select("content", F.lit(0).alias("low"), F.col("windows").alias("high"), F.struct("doc", "start").alias("first"))
    texts = materialize(run_texts(documents, found.where("kinds > 1 or copies = 1"), length), "run-texts")
    parts = repeated_windows(texts.where("not wide"), length, keep_first).unionByName(counted_windows(texts.where("wide"), length, keep_first))
    again = shared.join(whole.unionByName(parts, allowMissingColumns=True), "content")
    if keep_first:
        again = again.where(F.col("first").isNull() | (F.struct("doc", "start") != F.col("first")))
    spans = again.select(
        "doc", F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length - 1).alias("end")).alias("span"))
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` lists the maximal removed byte ranges, ``kept`` is the rest of
    the UTF-8 text, joined. A null text counts as empty, a row without key is
    left as it is, and rows that are the same in key and text repeat each other.
    Keys are whole numbers that name documents.
    """
    named = documents.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(named.where("doc is not null"), length)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data = value.as_py().encode()
                merged = merge_ranges(ranges.as_py() or [])
                sizes.append(len(data))
                removed.append(merged)
                kept.append(without_ranges(data, merged))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "removed", "kept"])

    return named.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(
        work, "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary")


def merge_ranges(ranges: list[dict]) -> list[dict]:
    out: list[dict] = []
    for r in ranges:
        if out and r["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], r["end"])
        else:
            out.append(dict(r))
    return out


def without_ranges(data: bytes, ranges: list[dict]) -> bytes:
    edges = [0, *(x for r in ranges for x in (r["start"], r["end"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from every document, and a digest of what it leaves."""
    cut = remove_repeats(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, documents: DataFrame, folder: str, length: int = SHORT_LENGTH) -> DataFrame:
    """Pipeline stage: repeated passages go from all texts but the first that has them, whole characters at a time.

    Documents keep their columns; ``n_chars`` follows the text. A document that
    loses all its words goes.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text")).where("doc is not null")
    spans = repeated_spans(texts, length, keep_first=True).select(F.col("doc").alias("_repeats_in"), F.col("spans").alias("_repeats"))
    rows = documents.join(spans, documents["doc_id"] == spans["_repeats_in"], "left").drop("_repeats_in")
    names = documents.columns
    schema, place = T.StructType([*documents.schema.fields, T.StructField("_cut", T.BooleanType())]), names.index("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cut, kept = batch.column(place).to_pylist(), [], []
            for row, ranges in enumerate(batch.column(len(names))):
                cut.append(ranges.is_valid)
                if ranges.is_valid:
                    texts[row] = without_ranges(texts[row].encode(), merge_ranges(ranges.as_py())).decode(errors="ignore")
                kept.append(not cut[-1] or bool(texts[row].strip(" \t\n\v\f\r")))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cut)], names=schema.names).filter(pa.array(kept))

    left = rows.mapInArrow(work, schema)
    if "n_chars" in names:
        left = left.withColumn("n_chars", F.when(F.col("_cut"), F.length("text")).otherwise(F.col("n_chars")).cast(schema["n_chars"].dataType))
    return left.drop("_cut")
