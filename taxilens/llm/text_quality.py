"""Judge documents by a language model of trusted text.

The model is an interpolated n-gram model over UTF-8 bytes with modified
Kneser-Ney discounts, trained on documents that are labelled good and not
toxic. One in five of these is held out, to set the limits by. Its counts and the joins that turn them into probabilities are
distributed: n-grams are counted in each task, added up by n-gram, and joined
with the totals of their contexts.

The finished probabilities are sorted tables of all n-grams seen, which every
worker holds, so that documents are scored where they are read. Two measures
follow, and each has a limit per language, a high quantile of the held-out documents. Where a
language has few of them, its limit is mostly their mean plus what all languages' documents exceed theirs by:

- ``perplexity`` of the whole text, per byte. Tables, shouting and symbol noise score high.
- ``odd_words``, the highest mean surprise of a word, in bits per byte. Ordinary text with a few
  words that are spelled unlike trusted text scores high.

Insults can be spelled like any other word. So a third measure counts ``marked_words``: words
that toxic documents have much more often than trusted ones, learned from a bounded
sample of labelled documents. Long texts hold some by chance, so the count is held against the one
expected for as many words of trusted text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.byte_batches import SpanHasher, lower_ascii, text_slices, word_bounds
from taxilens.session import materialize, table_path

ORDER = 5
QUANTILE = 0.99
ODD_WORD_BYTES = 4
UNSEEN = 1 / 256
SAMPLED_TEXTS = 20_000  # labelled documents of each kind that marked words are learned from
MARK_TEXTS, MARK_RATIO = 3, 10  # a marked word is in so many toxic texts, and so many times as common there
MEASURES = ("perplexity", "odd_words", "marked_words")
LIMITED = MEASURES[:2]  # have a limit per language


def packed_grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For each byte, it and the ``order - 1`` bytes before it as one number; 0 stands before a text."""
    out, at = np.zeros(len(data), np.uint64), np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(order - 1, -1, -1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[:len(data) - back]
        out = out << np.uint64(8) | np.where(at >= back, earlier, 0).astype(np.uint64)
    return out


def text_words(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """Starts and ends of words, words by text, and the words' hashes with A-Z in lower case."""
    starts, ends, counts = word_bounds(data, offsets)
    return starts, ends, counts, hasher.spans(hasher.prefix(lower_ascii(data)), starts, ends)


def count_labelled(texts: DataFrame, order: int) -> DataFrame:
    """Counts of ``kind`` and ``gram``, added up in each task before the shuffle.

    ``texts`` has ``text``, ``toxic`` and ``sampled``. Kind 0 is how often each n-gram occurs
    in trusted texts, kinds 1 and 2 are how many of the sampled trusted and toxic texts hold each word.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            toxic, sampled = (batch.column(k).to_numpy(zero_copy_only=False).astype(bool) for k in (1, 2))
            found: list[list[np.ndarray]] = [[], [], []]
            for first, end, data, offsets in text_slices(batch.column(0)):
                trusted = np.repeat(~toxic[first:end], np.diff(offsets))
                found[0].append(packed_grams(data, offsets, order)[trusted])
                *_, counts, words = text_words(data, offsets, hasher)
                row = np.repeat(np.arange(first, end), counts)
                for kind, chosen in ((1, sampled & ~toxic), (2, sampled & toxic)):
                    own = chosen[row]
                    found[kind].append(np.unique(np.stack([row[own].astype(np.uint64), words[own]]), axis=1)[1])
            for kind, grams in enumerate(found):
                grams, counts = np.unique(np.concatenate([*grams, np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), kind, np.int32)), pa.array(grams.view(np.int64)), pa.array(counts)],
                                                 names=["kind", "gram", "n"])

    return texts.select("text", "toxic", "sampled").mapInArrow(work, "kind int, gram long, n long").groupBy("kind", "gram").agg(F.sum("n").alias("n"))


def marked_words(counts: DataFrame, trusted: int, toxic: int) -> np.ndarray:
    """Hashes of the words that mark toxic texts, from how many texts of each kind were sampled."""
    words = counts.where("kind > 0").groupBy("gram").agg(F.sum(F.when(F.col("kind") == 1, F.col("n")).otherwise(0)).alias("good"),
                                                         F.sum(F.when(F.col("kind") == 2, F.col("n")).otherwise(0)).alias("bad"))
    common = F.col("bad") / F.lit(max(toxic, 1)) >= MARK_RATIO * (F.col("good") + 1) / F.lit(max(trusted, 1))
    return np.sort(words.where((F.col("bad") >= MARK_TEXTS) & common).select("gram").toArrow().column("gram").to_numpy().view(np.uint64))


def model_rows(counts: DataFrame, order: int) -> DataFrame:
    """Probabilities and back-off weights: ``kind`` (``p`` or ``w``), ``order``, ``gram`` and ``value``.

    Lower orders count in how many contexts an n-gram occurs, not how often.
    """
    out = []
    for size in range(order, 0, -1):
        if size < order:
            counts = materialize(counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")).agg(F.count("*").alias("n")), "gram-counts")
        seen = counts.agg(*[F.count(F.when(F.col("n") == k, 1)).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
        cuts = discounts(*seen)
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        rows = counts.select("gram", "n", cut.alias("cut"), F.shiftright("gram", 8).alias("context"))
        totals = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("spare"))
        out.append(rows.join(totals, "context").select(F.lit("p").alias("kind"), F.lit(size).alias("order"), "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("value")))
        out.append(totals.select(F.lit("w").alias("kind"), F.lit(size).alias("order"), F.col("context").alias("gram"), (F.col("spare") / F.col("total")).alias("value")))
    rows = out[0]
    for more in out[1:]:
        rows = rows.unionByName(more)
    return rows


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What counts of 1, 2, and 3 or more give up; fixed values where the sample is too small to tell."""
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.75, 0.9
    share = n1 / (n1 + 2 * n2)
    found = (k - (k + 1) * share * b / a for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return tuple(min(max(x, 0.05), k - 0.05) for k, x in zip((1, 2, 3), found, strict=True))


def model_tables(rows: DataFrame, order: int) -> dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]:
    """The model as n-grams in ascending order and their values, by kind and order; gathered on the Spark driver."""
    model = rows.select((F.col("kind") == "w").alias("weight"), F.col("order").cast("byte"), "gram", F.col("value").cast("float")).toArrow()
    weight, sizes, grams, values = (model.column(k).to_numpy() for k in range(4))
    grams, tables = grams.view(np.uint64), {}
    for kind in "pw":
        for size in range(1, order + 1):
            own = np.flatnonzero((sizes == size) & (weight == (kind == "w")))
            own = own[np.argsort(grams[own])]
            tables[kind, size] = grams[own], values[own]
    return tables


def look_up(table: tuple[np.ndarray, np.ndarray], grams: np.ndarray, missing: float) -> np.ndarray:
    """The value of each n-gram, ``missing`` where the table does not have it."""
    known, values = table
    if not len(known):
        return np.full(len(grams), missing, np.float32)
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[place] == grams, values[place], np.float32(missing))


def surprise(data: np.ndarray, offsets: np.ndarray, tables: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]], order: int) -> np.ndarray:
    """Bits of surprise at each byte; each distinct n-gram is looked up once."""
    grams, places = np.unique(packed_grams(data, offsets, order), return_inverse=True)
    chance = np.full(len(grams), UNSEEN, np.float32)
    for size in range(1, order + 1):
        own = grams & np.uint64((1 << 8 * size) - 1)
        chance = look_up(tables["p", size], own, 0) + look_up(tables["w", size], own >> np.uint64(8), 1) * chance
    return -np.log2(np.maximum(chance, 1e-9))[places]


def score_texts(documents: DataFrame, shared: Broadcast, key: str = "doc_id", text: str = "text", group: str = "lang", order: int = ORDER) -> DataFrame:
    """Per document: ``doc_id``, ``lang``, the three measures, null without a word, and ``n_words``.

    ``shared`` holds the model's tables and the marked words.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (tables, marked) = SpanHasher(), shared.value
        maybe = np.zeros(1 << 22, bool)  # most words are told apart by their first bits
        maybe[(marked >> np.uint64(42)).astype(np.int64)] = True
        for batch in batches:
            whole, odd, marks, sizes = [], [], [], []
            for _, _, data, offsets in text_slices(batch.column(2)):
                bits = np.concatenate([[0.0], np.cumsum(surprise(data, offsets, tables, order), dtype=np.float64)])
                starts, ends, counts, words = text_words(data, offsets, hasher)
                hits = np.flatnonzero(maybe[(words >> np.uint64(42)).astype(np.int64)])
                hits = hits[np.isin(words[hits], marked)]
                row = np.searchsorted(np.cumsum(counts), hits, side="right")
                mean = np.where(ends - starts >= ODD_WORD_BYTES, (bits[ends] - bits[starts]) / (ends - starts), 0)
                some = counts > 0
                highest = np.full(len(counts), np.nan)
                if some.any():
                    highest[some] = np.maximum.reduceat(mean, (np.cumsum(counts) - counts)[some])
                per_byte = (bits[offsets[1:]] - bits[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
                whole.append(np.where(some, 2 ** per_byte, np.nan))
                odd.append(highest)
                marks.append(np.where(some, np.bincount(row, minlength=len(counts)), np.nan))
                sizes.append(counts)
            flat = [pa.array(np.concatenate([*x, np.zeros(0)]), from_pandas=True) for x in (whole, odd, marks, sizes)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *flat], names=["doc_id", "lang", *MEASURES, "n_words"])

    rows = documents.select(F.col(key).cast("long").alias("doc"), F.col(group).cast("string").alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(work, "doc_id long, lang string, " + ", ".join(f"{x} double" for x in (*MEASURES, "n_words")))


def language_limits(sound: DataFrame, quantile: float) -> DataFrame:
    """Per ``lang`` the limit ``most_`` of each measure, from the measures of trusted documents.

    A high quantile of few documents is merely their maximum, which the next one may well exceed.
    So it counts by the number of documents expected above it. The rest of the weight
    has the language's mean plus the quantile of all documents' distances from their
    language's mean, widened as the mean of few documents is itself uncertain.
    """
    own = sound.groupBy("lang").agg(F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in LIMITED],
                                    *[F.percentile_approx(c, quantile, 10_000).alias(f"own_{c}") for c in LIMITED])
    apart = sound.join(F.broadcast(own.withColumnRenamed("lang", "_lang")), F.col("lang").eqNullSafe(F.col("_lang"))).agg(
        *[F.percentile_approx(F.col(c) - F.col(f"mean_{c}"), quantile, 10_000).alias(f"apart_{c}") for c in LIMITED])
    above = F.col("n") * (1 - quantile)
    share = above / (above + 1)
    return own.crossJoin(F.broadcast(apart)).select("lang", *[
        (share * F.col(f"own_{c}") + (1 - share) * (F.col(f"mean_{c}") + F.col(f"apart_{c}") * F.sqrt(1 + 1 / F.col("n")))).alias(f"most_{c}") for c in LIMITED])


def mark_surprise(marks: Column, expected: Column) -> Column:
    """How unlikely so many marked words or more are where ``expected`` are usual, as a negative logarithm (Poisson)."""
    start = F.struct(F.exp(-expected).alias("term"), F.lit(0.0).alias("below"))
    fewer = F.aggregate(F.sequence(F.lit(1), marks.cast("int")), start, lambda x, k: F.struct(
        (x["term"] * expected / k).alias("term"), (x["below"] + x["term"]).alias("below")), lambda x: x["below"])
    return F.when(marks > 0, -F.log(F.greatest(1 - fewer, F.lit(1e-15)))).otherwise(F.lit(0.0))


def with_mark_surprise(scores: DataFrame, sound: DataFrame) -> DataFrame:
    """``scores`` with ``surprise``, that of their marked words given how many the trusted texts of the language have.

    A language's rate starts from that of all languages, as if one marked word had been seen at that rate.
    """
    rate = F.broadcast(sound.agg(((F.coalesce(F.sum("marked_words"), F.lit(0)) + 1) / (F.coalesce(F.sum("n_words"), F.lit(0)) + 1)).alias("rate")))
    seen = F.broadcast(sound.groupBy(F.col("lang").alias("_lang")).agg(F.sum("marked_words").alias("marks"), F.sum("n_words").alias("words")))
    own = (F.coalesce("marks", F.lit(0)) + 1) / (F.coalesce("words", F.lit(0)) + 1 / F.col("rate"))
    joined = scores.join(seen, F.col("lang").eqNullSafe(F.col("_lang")), "left").crossJoin(rate)
    return joined.select(*scores.columns, mark_surprise(F.col("marked_words"), own * F.col("n_words")).alias("surprise"))


def judge_quality(documents: DataFrame, labels: DataFrame, quantile: float = QUANTILE, order: int = ORDER) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, the three measures and ``kept``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1). A document is kept if
    no measure is above its language's limit, and its marked words are not more than chance brings to
    its length. Languages without held-out documents, null among them, take the limit over all languages. Documents without words
    are rejected. Without any trusted text nothing can be judged, and all others are kept.
    """
    labelled = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic"), F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False)).alias("trusted"))
    labelled = labelled.where("toxic or trusted").dropDuplicates(["doc_id"])
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    sizes = {r["toxic"]: r["count"] for r in labelled.where(~held_out).groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), min(1.0, SAMPLED_TEXTS / sizes.get(True, 1))).otherwise(min(1.0, SAMPLED_TEXTS / sizes.get(False, 1)))
    training = labelled.where(~held_out).withColumn("sampled", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < share * 1_000_000)
    # Labels grow with the documents, so they are never sent to all workers.
    texts = documents.select("doc_id", "text").where("text is not null").join(training.hint("shuffle_hash"), "doc_id")
    counts = materialize(count_labelled(texts, order), "label-counts")
    marked = marked_words(counts, min(sizes.get(False, 0), SAMPLED_TEXTS), min(sizes.get(True, 0), SAMPLED_TEXTS))
    model = materialize(model_rows(counts.where("kind = 0").select("gram", "n"), order), "model")
    shared = documents.sparkSession.sparkContext.broadcast((model_tables(model, order), marked))
    scores = materialize(score_texts(documents, shared, order=order), "text-scores")
    shared.destroy()

    sound = scores.join(labelled.where("trusted").where(held_out), "doc_id", "left_semi")
    scores, sound = with_mark_surprise(scores, sound), with_mark_surprise(sound, sound)
    by_language = language_limits(sound, quantile)
    usual = F.greatest(F.percentile_approx("surprise", quantile, 10_000), F.lit(-math.log(max(1 - quantile, 1e-15))))
    overall = sound.agg(*[F.percentile_approx(c, quantile, 10_000).alias(f"any_{c}") for c in LIMITED], F.when(F.count("*") > 0, usual).alias("usual"))
    judged = scores.join(F.broadcast(by_language.withColumnRenamed("lang", "_lang")), F.col("lang") == F.col("_lang"), "left").join(F.broadcast(overall))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("surprise") <= F.col("usual"), F.lit(True))
    for c in LIMITED:
        kept = kept & F.coalesce(F.col(c) <= F.coalesce(f"most_{c}", f"any_{c}"), F.lit(True))
    return judged.select("doc_id", "lang", *MEASURES, kept.alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    return judge_quality(documents, spark.read.parquet(table_path(folder, "labels")))


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: documents that the model rejects go."""
    judged = judge_quality(documents, spark.read.parquet(table_path(folder, "labels")))
    return documents.join(judged.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(documents.columns)
