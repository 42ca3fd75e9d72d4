"""Tell the language of a text by error-correcting output codes.

Each language has a codeword of bits. For each bit, a binary classifier over
hashed three-byte strings tells whether a text belongs to the languages with
the bit set. The outputs are compared with every codeword under a loss, in which a
classifier counts the more for a language, the better it knows that language.
The nearest codeword wins. If the next one is almost as near, the text is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.byte_batches import lower_ascii, text_slices
from taxilens.session import table_path

BUCKETS = 1 << 16
TRAINING_ROWS = 30_000
UNKNOWN = "und"
SHARPNESS = 8.0
AMBIGUOUS_BELOW = 0.6


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes from each place on."""
    data = lower_ascii(data).astype(np.uint32)
    return ((data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)).astype(np.int64)


def codewords(classes: int) -> np.ndarray:
    """A row of -1 and 1 for each class; any two rows differ in about half of the bits.

    Up to seven classes get every possible split once, more get the best of
    many random codes.
    """
    if classes <= 7:
        splits = np.arange(1, 1 << max(classes - 1, 1))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1, -1)[:, :max(len(splits), 1)]
    draw, best, apart = np.random.default_rng(5), None, -1
    bits = 10 * int(np.ceil(np.log2(classes)))
    for _ in range(50):
        code = draw.choice([-1, 1], (classes, bits))
        distance = (bits - code @ code.T) / 2 + bits * np.eye(classes)
        if distance.min() > apart and (np.abs(code.sum(0)) < classes).all():
            best, apart = code, distance.min()
    return best


def count_strings(texts: DataFrame) -> DataFrame:
    """How often each bucket occurs in the texts of each ``lang``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes, totals = langs.indices.to_numpy(), np.zeros((len(langs.dictionary), BUCKETS), np.int64)
            for first, end, data, offsets in text_slices(batch.column(1)):
                for row in range(first, end):
                    own = data[offsets[row - first]:offsets[row - first + 1]]
                    if len(own) > 2:
                        totals[codes[row]] += np.bincount(buckets(own), minlength=BUCKETS)
            rows, found = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(rows)), pa.array(found.astype(np.int32)), pa.array(totals[rows, found])],
                                             names=["lang", "bucket", "n"])

    return texts.select("lang", "text").mapInArrow(work, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Languages, codewords, string weights by bit, and how well each bit knows each language.

    Uses ``lang`` and ``text``, of about ``rows`` rows at most, chosen by a hash of the text.
    """
    known = texts.where("lang is not null and text is not null")
    share = min(1.0, rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    counted = count_strings(sample).toArrow()
    langs = sorted(set(counted.column("lang").to_pylist()))
    totals = np.full((len(langs), BUCKETS), 0.5)
    place = {x: k for k, x in enumerate(langs)}
    totals[[place[x] for x in counted.column("lang").to_pylist()], counted.column("bucket").to_numpy()] += counted.column("n").to_numpy()
    share_of = totals / totals.sum(1, keepdims=True)
    code = codewords(max(len(langs), 1))[:len(langs)]
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for bit in range(code.shape[1] if len(langs) > 1 else 0):
        weights[:, bit] = np.log(share_of[code[:, bit] > 0].mean(0)) - np.log(share_of[code[:, bit] < 0].mean(0))
    skill = np.maximum(share_of @ weights * code, 1e-3)
    return langs, code, weights, skill / skill.sum(1, keepdims=True)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """``documents`` without ``text``, with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A null text, or one without any letter, is ``und`` with score 0, as is all text
    if the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = [f for f in documents.schema.fields if f.name not in (text, "lang_pred", "score", "ambiguous")]
    rows = documents.select(*[F.col(f"`{f.name}`") for f in others], F.when(has_letter(F.col(text)), F.col(text)).alias("_text"))
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, code, weights, skill = shared.value
        for batch in batches:
            column = batch.column(len(others))
            margins = np.zeros((len(column), code.shape[1]))
            for first, end, data, offsets in text_slices(column):
                full = np.flatnonzero(np.diff(offsets) > 2)
                if len(full):
                    values = weights[buckets(data)]
                    edges = np.stack([offsets[full], offsets[full + 1] - 2], 1).ravel()
                    sums = np.add.reduceat(np.concatenate([values, np.zeros((1, values.shape[1]), np.float32)]), edges)[::2]
                    margins[first + full] = sums / (np.diff(offsets)[full] - 2)[:, None]
            if langs:
                loss = (skill * np.logaddexp(0, -SHARPNESS * code * margins[:, None, :])).sum(2)
                nearness = np.exp(loss.min(1, keepdims=True) - loss)
                nearness /= nearness.sum(1, keepdims=True)
                best, score = nearness.argmax(1), nearness.max(1)
            valid = column.is_valid().to_numpy(zero_copy_only=False) & bool(langs)
            names = [langs[best[k]] if ok else UNKNOWN for k, ok in enumerate(valid)]
            scores = np.where(valid, score, 0.0) if langs else np.zeros(len(column))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores), pa.array(scores < AMBIGUOUS_BELOW)],
                                             names=schema.names)

    return rows.mapInArrow(work, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents, by a checksum of the id, is held out of training."""
    documents = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"), "text", "lang")
    model = train(documents.where("not held_out").select("lang", "text"))
    return predict(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
