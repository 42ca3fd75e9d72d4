"""Find passages of benchmark items in documents, also when words were changed.

An item leaks into a document if some passage of the document is within
``edit_percent`` of the item's length in word edits (insert, delete, replace).

1. Every word position starts a window for each band of item lengths. A
   passage within the allowed edits still holds most of the item's word pairs,
   so windows with fewer pairs than any item of the band needs are left out. This loses nothing.
2. The remaining windows and the items are embedded by random walks: at each
   step the walk writes the current word, and a random bit of that word says
   whether to move on. After an edit two walks soon meet again, so few edits mean
   few differing steps.
3. Each repetition samples a few steps; windows that agree with an item there
   are candidates. The number of repetitions follows from the target recall.
4. Candidates are aligned word by word, exactly.

Items of fewer than ``MIN_WORDS`` words are cut into one part more than edits are allowed, so that one of the parts
stands unchanged. These parts are looked up, and aligned like other candidates. This misses nothing.

Items go to the workers in blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.byte_batches import SpanHasher, lower_ascii, mix, text_slices, word_bounds
from taxilens.session import table_path

EDIT_PERCENT = 20
RECALL = 0.99
MIN_WORDS = 8
BLOCK_ITEMS = 20_000
SAMPLED_STEPS = 2
STEP_AGREES = 0.6  # share of steps on which walks at the edit limit agree, at least
PAIR_BITS = 24


@dataclass
class Band:
    """Items of similar length and their sampled walks, by repetition."""

    shortest: int
    longest: int
    needed: int  # word pairs that are left of any item at the edit limit
    items: list[int] = field(default_factory=list)
    tables: list[tuple[np.ndarray, dict[int, list[int]]]] = field(default_factory=list)


def text_words(column: pa.Array, hasher: SpanHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and word offsets of each slice; A-Z count as a-z."""
    for first, _, data, offsets in text_slices(column):
        data = lower_ascii(data)
        starts, ends, counts = word_bounds(data, offsets)
        yield first, hasher.spans(hasher.prefix(data), starts, ends), np.concatenate([[0], np.cumsum(counts)])


def walk_samples(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, repetition: int, steps: list[int]) -> np.ndarray:
    """A hash of what the walks from ``begins`` write at the sampled steps; past ``ends`` they write 0."""
    padded = np.append(words, np.uint64(0))
    moves = mix(padded + np.uint64(repetition * 2 + 1))
    at, out = begins.copy(), np.zeros(len(begins), np.uint64)
    for step in range(steps[-1] + 1):
        here = np.where(at < ends, at, len(words))
        if step in steps:
            out = mix(out * np.uint64(3) + padded[here])
        at += (moves[here] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
    return out


def edits_allowed(words: int, percent: int) -> int:
    return words * percent // 100


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between the item and any part of the passage, with the part's start and end."""
    best = [(0, k) for k in range(len(passage) + 1)]
    for word in item.tolist():
        row = [(best[0][0] + 1, 0)]
        for k, other in enumerate(passage.tolist()):
            same = best[k] if word == other else (best[k][0] + 1, best[k][1])
            row.append(min(same, (best[k + 1][0] + 1, best[k + 1][1]), (row[k][0] + 1, row[k][1])))
        best = row
    end = min(range(len(best)), key=lambda k: best[k][0])
    return best[end][0], best[end][1], end


class Matcher:
    """Finds the items of one block in slices of documents."""

    def __init__(self, items: list[tuple[int, str]], percent: int, recall: float) -> None:
        self.hasher, self.percent = SpanHasher(), percent
        self.keys = [k for k, _ in items]
        self.words: list[np.ndarray] = []
        for _, words, offsets in text_words(pa.array([t for _, t in items], pa.string()), self.hasher):
            self.words += [words[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        self.short: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))  # items by size and hash of a part, with its place
        bands: dict[int, Band] = {}
        for number, words in enumerate(self.words):
            if len(words) < MIN_WORDS:
                place = 0
                for part in np.array_split(words, edits_allowed(len(words), percent) + 1) if len(words) else []:
                    self.short[len(part)][int(self._phrases(part, len(part))[0])].append((number, place))
                    place += len(part)
                continue
            self.pairs[self._pairs(words)] = True
            size = int(math.log(len(words), 1.25))
            needed = len(words) - 1 - 2 * edits_allowed(len(words), percent)
            band = bands.setdefault(size, Band(len(words), len(words), needed))
            band.needed = min(band.needed, needed)
            band.shortest, band.longest = min(band.shortest, len(words)), max(band.longest, len(words))
            band.items.append(number)
        self.bands = list(bands.values())
        draw = np.random.default_rng(11)
        hit = STEP_AGREES ** SAMPLED_STEPS
        for band in self.bands:
            for repetition in range(math.ceil(math.log(1 - recall) / math.log(1 - hit))):
                steps = np.sort(draw.choice(2 * band.shortest - 4, SAMPLED_STEPS, replace=False)).tolist()
                table = defaultdict(list)
                for number in band.items:
                    words = self.words[number]
                    sample = walk_samples(words, np.zeros(1, np.int64), np.array([len(words)]), repetition, steps)
                    table[int(sample[0])].append(number)
                band.tables.append((np.array(steps), dict(table)))

    @staticmethod
    def _pairs(words: np.ndarray) -> np.ndarray:
        return (mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)

    @staticmethod
    def _phrases(words: np.ndarray, size: int) -> np.ndarray:
        """Hashes of each ``size`` successive words."""
        count = max(len(words) - size + 1, 0)
        out = np.zeros(count, np.uint64)
        for k in range(size):
            out = mix(out * np.uint64(3) + words[k:k + count])
        return out

    def _find_short(self, words: np.ndarray, offsets: np.ndarray, candidates: dict[tuple[int, int], set[int]]) -> None:
        """Add where each short item would start in each row if the part found there were unchanged."""
        for size, table in self.short.items():
            phrases = self._phrases(words, size)
            for at in np.flatnonzero(np.isin(phrases, np.fromiter(table, np.uint64, len(table)))).tolist():
                row = int(np.searchsorted(offsets, at, side="right")) - 1
                for number, place in table[int(phrases[at])] if at + size <= offsets[row + 1] else []:
                    candidates[row, number].add(max(at - place, int(offsets[row])))

    def find(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item number, edits, first word and end word of the best match of each item in each row."""
        candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
        self._find_short(words, offsets, candidates)
        known = np.zeros(len(words) + 1, np.int32)
        if len(words):
            np.cumsum(self.pairs[self._pairs(words)], out=known[1:-1])
            known[-1] = known[-2]
        for band in self.bands if len(words) >= MIN_WORDS // 2 else []:
            edits = edits_allowed(band.longest, self.percent)
            reach = np.minimum(np.arange(len(words)) + band.longest + edits, len(words))
            begins = np.flatnonzero(known[reach] - known[:-1] >= band.needed)
            rows = np.searchsorted(offsets, begins, side="right") - 1
            for repetition, (steps, table) in enumerate(band.tables if len(begins) else []):
                samples = walk_samples(words, begins, offsets[rows + 1], repetition, steps.tolist())
                for at in np.flatnonzero(np.isin(samples, np.fromiter(table, np.uint64, len(table)))).tolist():
                    for number in table[int(samples[at])]:
                        candidates[int(rows[at]), number].add(int(begins[at]))
        for (row, number), places in candidates.items():
            found = self._best(words, int(offsets[row]), int(offsets[row + 1]), self.words[number], sorted(places))
            if found:
                yield row, number, *found

    def _best(self, words: np.ndarray, first: int, end: int, item: np.ndarray, places: list[int]) -> tuple[int, int, int] | None:
        """The exact best alignment near any of the places, if it is within the allowed edits."""
        edits, best, done = edits_allowed(len(item), self.percent), None, -1
        needed = len(item) - edits
        for place in places:
            if place < done:
                continue
            low, high = max(first, place - edits), min(end, place + len(item) + 3 * edits + 2)
            done = place + edits + 2
            passage = words[low:high]
            if np.isin(item, passage).sum() < needed:
                continue
            distance, start, stop = align(item, passage)
            if distance <= edits and (best is None or distance < best[0]):
                best = distance, low + start - first, low + stop - first
        return best


def find_leaks(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", edit_percent: int = EDIT_PERCENT, recall: float = RECALL) -> DataFrame:
    """One row for each item found in each document: ``doc_id``, ``item_id``, ``edits``, ``first_word``, ``end_word``.

    The range of words is that of the best match. Words are compared with A-Z
    in lower case. Null texts and items without words have no result. Equal rows are each reported.
    """
    named = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("text is not null")
    passages = items.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    blocks = -(-passages.count() // BLOCK_ITEMS)
    schema = "doc_id long, item_id long, edits int, first_word long, end_word long"
    found = []
    for block in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found.append(named.mapInArrow(_search(sorted(tuple(r) for r in rows if r["item"] is not None), edit_percent, recall), schema))
    return reduce(DataFrame.unionByName, found) if found else named.sparkSession.createDataFrame([], schema)


def _search(items: list[tuple[int, str]], percent: int, recall: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(items, percent, recall)
        for batch in batches:
            out = [(first + row, number, *rest) for first, words, offsets in text_words(batch.column(1), matcher.hasher)
                   for row, number, *rest in matcher.find(words, offsets)]
            if out:
                rows, numbers, edits, begins, ends = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array([matcher.keys[n] for n in numbers], pa.int64()), pa.array(edits, pa.int32()),
                    pa.array(begins, pa.int64()), pa.array(ends, pa.int64())], names=["doc_id", "item_id", "edits", "first_word", "end_word"])
    return work


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))


def drop_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: documents that hold a benchmark item go."""
    leaks = find_leaks(documents, spark.read.parquet(table_path(folder, "benchmark")))
    return documents.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
