"""Pack tokenized documents into training sequences of one length, without padding.

Every task keeps a few sequences open. A piece of text goes into the open sequence that it
fills best. If none has room, the fullest one is filled up with the start of the piece and
leaves, and the rest of the piece goes on. So only the sequences that are still open at the end of a
task are not full. These are packed again, those of many tasks in one, until a single task has the last
ones. What remains there is cut into sequences whose lengths are powers of two.

Token ids are kept as bytes, four for each id with the lowest first, which NumPy reads by
``np.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from taxilens.llm.byte_batches import text_slices
from taxilens.llm.storage import stored
from taxilens.session import table_path

OPEN_SEQUENCES = 16
MERGED_TASKS = 256  # tasks whose open sequences are packed on by one
ID_BYTES = 4
KNOWN_WORDS, KNOWN_BYTES = 1_000_000, 32 << 20
JOINED_BYTES = 1 << 17
PROBES = ("a b", "It's  3 pm\n\n(ok) \t<x>", "é ñ, ß é ́x", "12 34")


class WordPlaces(dict):
    """Numbers words in order of appearance; ``new`` lists those not seen before."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place


class WordCoder:
    """Token ids of texts, put together from those of their words, which are remembered up to a bound.

    Where the tokenizer never joins a letter with the mark after it, a word and its final mark count as two words.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter = self.tokenizer.pre_tokenizer
        added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = np.zeros(256, bool)
        for mark in ".,;:!?" if splitter else "":
            apart = [part[1] for part in splitter.pre_tokenize_str(f"ab{mark}")] == [(0, 2), (2, 3)]
            self.marks[ord(mark)] = apart and not any(mark in x for x in added)
        self._forget()

    def _forget(self) -> None:
        self.places = WordPlaces()
        self.starts, self.ids, self.size = np.zeros(1, np.int64), np.zeros(0, "<u4"), 0

    def plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Encode many words as one text, and tell their tokens apart by where they start."""
        first = 0
        starts, ids = [self.starts], [self.ids]
        while first < len(words):
            end, size = first, 0
            while end < len(words) and (end == first or size < JOINED_BYTES):
                size += len(words[end])
                end += 1
            text = b" ".join(words[first:end]).decode()
            coded = self.tokenizer.encode(text, add_special_tokens=False)
            chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
            at = np.array([x[0] for x in coded.offsets], np.int64)
            ids.append(np.array(coded.ids, "<u4"))
            starts.append(np.searchsorted(at, np.append(np.flatnonzero(chars == 32), len(chars))) + starts[-1][-1])
            first, self.size = end, self.size + size
        self.starts, self.ids = np.concatenate(starts), np.concatenate(ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text ends; texts are given as in ``text_slices``."""
        letter = (data[:-1] | 32) - 97 < 26
        cuts = np.flatnonzero(letter & self.marks[data[1:]]) + 1
        offsets = offsets + np.searchsorted(cuts, offsets)
        joined = np.insert(data, cuts, 32).tobytes()
        if len(self.places) > KNOWN_WORDS or self.size > KNOWN_BYTES:
            self._forget()
        words, ends = [], [0]
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            words += joined[begin:end].split()
            ends.append(len(words))
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if self.places.new:
            self._learn(self.places.new)
            self.places.new = []
        begins = self.starts[place]
        sizes = self.starts[place + 1] - begins
        stops = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(begins - stops[:-1], sizes) + np.arange(stops[-1])]
        return ids, stops[ends[1:]]


@functools.lru_cache(maxsize=1)
def word_coder(definition: str) -> WordCoder:
    """One coder for each worker process, whose memory later tasks use too."""
    return WordCoder(definition)


class OpenSequences:
    """Places pieces ``(doc, start, ids, doc_tokens)``, ``ids`` as bytes, into sequences of ``size`` tokens."""

    def __init__(self, size: int, keep: int, first_id: int) -> None:
        self.size, self.keep, self.next_id = size * ID_BYTES, keep, first_id
        self.open: list[list] = []  # free bytes and pieces of each
        self.done: list[tuple] = []

    def add(self, piece: tuple) -> None:
        while True:
            need = len(piece[2])
            fitting = [x for x in self.open if x[0] >= need]
            if fitting:
                best = min(fitting, key=lambda x: x[0])
            elif need < self.size and len(self.open) < self.keep:
                best = [self.size, []]
                self.open.append(best)
            else:
                best = min(self.open, key=lambda x: x[0]) if need < self.size else [self.size, []]
                head, piece = cut_piece(piece, best[0])
                self._put(best, head)
                if not piece[2]:
                    return
                continue
            self._put(best, piece)
            return

    def _put(self, sequence: list, piece: tuple) -> None:
        sequence[0] -= len(piece[2])
        sequence[1].append(piece)
        if not sequence[0]:
            self._emit(sequence[1], True)
            self.open = [x for x in self.open if x is not sequence]

    def _emit(self, pieces: list[tuple], full: bool) -> None:
        offset = 0
        for doc, start, ids, tokens in pieces:
            self.done.append((doc, start, len(ids) // ID_BYTES, ids, tokens, self.next_id, offset, full))
            offset += len(ids) // ID_BYTES
        self.next_id += 1

    def leave(self) -> None:
        """Give out the open sequences as they are."""
        for _, pieces in self.open:
            self._emit(pieces, False)
        self.open = []

    def close(self) -> None:
        """Join what is open into full sequences, and the rest into some whose lengths are powers of two."""
        pieces = [p for _, own in sorted(self.open, key=lambda x: x[0]) for p in own]
        self.open, self.keep = [], 1
        for piece in pieces:
            self.add(piece)
        pieces = [p for _, own in self.open for p in own]
        left = sum(len(p[2]) for p in pieces) // ID_BYTES
        while left:
            room, own = (1 << left.bit_length() - 1) * ID_BYTES, []
            left -= room // ID_BYTES
            while room:
                head, rest = cut_piece(pieces[0], room)
                own.append(head)
                room -= len(head[2])
                pieces[:1] = [rest] if rest[2] else []
            self._emit(own, True)
        self.open = []

    def batches(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        if self.done:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*self.done, strict=True), schema, strict=True)], schema=schema)
            self.done = []


def cut_piece(piece: tuple, room: int) -> tuple[tuple, tuple]:
    """The first ``room`` bytes of a piece, and the rest."""
    doc, start, ids, tokens = piece
    return (doc, start, ids[:room], tokens), (doc, start + len(ids[:room]) // ID_BYTES, ids[room:], tokens)


def _piece_schema(key: T.DataType) -> T.StructType:
    fields = (("doc_id", key), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()), ("doc_tokens", T.LongType()),
              ("sequence_id", T.LongType()), ("offset", T.LongType()), ("full", T.BooleanType()))
    return T.StructType([T.StructField(*x) for x in fields])


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def pack_texts(documents: DataFrame, definition: str, size: int, end_id: int | None, key: str, text: str) -> DataFrame:
    """Tokenize and pack what each task reads; the sequences left open have ``full`` false."""
    schema = _piece_schema(documents.schema[key].dataType)
    end = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, arrow = word_coder(definition), _arrow(schema)
        packer = OpenSequences(size, OPEN_SEQUENCES, TaskContext.get().partitionId() << 32)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, last, data, offsets in text_slices(batch.column(1)):
                ids, ends = coder.encode(data, offsets)
                flat, begin = ids.tobytes(), 0
                for doc, stop in zip(keys[first:last], (ends * ID_BYTES).tolist(), strict=True):
                    own = flat[begin:stop] + end
                    begin = stop
                    if own:
                        packer.add((doc, 0, own, len(own) // ID_BYTES))
                yield from packer.batches(arrow)
        packer.leave()
        yield from packer.batches(arrow)

    return documents.select(F.col(key), F.col(text)).mapInArrow(work, schema)


def pack_again(pieces: DataFrame, size: int, level: int, last: bool) -> DataFrame:
    """Pack the pieces of open sequences on, those with one ``merged`` in one task; ``last`` leaves nothing open."""
    schema = pieces.drop("merged").schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, arrow = OpenSequences(size, OPEN_SEQUENCES, level << 56 | TaskContext.get().partitionId() << 32), _arrow(schema)
        for batch in batches:
            for piece in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")), strict=True):
                packer.add(piece)
            yield from packer.batches(arrow)
        packer.close() if last else packer.leave()
        yield from packer.batches(arrow)

    return pieces.repartition("merged").sortWithinPartitions("sequence_id", "offset").drop("merged").mapInArrow(work, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int | None = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence, with its token ids.

    ``start`` and ``length`` place the piece in its document of ``doc_tokens`` tokens, ``sequence_id`` and
    ``offset`` in the packed sequences. Every token of every row is in exactly one piece. Documents are
    tokenized without special tokens of the tokenizer's own and end with ``end_id``; with None, texts without tokens
    have no piece. Null texts count as empty. Repeated rows, and those without key, are packed like any others.
    A document and its ids must fit into a task's memory. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    coder = WordCoder(definition)
    for probe in PROBES:
        if coder.plain(probe) != [i for w in probe.encode().split() for i in coder.plain(w.decode())]:
            raise ValueError(f"{tokenizer_file} joins text across white space")
    levels = [stored(pack_texts(documents, definition, size, end_id, key, text), "packed-texts")]
    part = F.shiftright("sequence_id", 32).bitwiseAND((1 << 24) - 1)
    while True:
        left = levels[-1].where("not full")
        top = left.agg(F.max(part)).first()[0]
        if top is None:
            break
        merged = left.withColumn("merged", F.lit(0) if top < MERGED_TASKS else F.floor(part / MERGED_TASKS))
        levels.append(stored(pack_again(merged, size, len(levels), top < MERGED_TASKS), "packed-again"))
    return functools.reduce(DataFrame.unionByName, levels).where("full").drop("full")


def document_packing(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, size: int = 2048) -> DataFrame:
    """Where every piece of every document went, with a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(table_path(folder, "documents")), path, size)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
