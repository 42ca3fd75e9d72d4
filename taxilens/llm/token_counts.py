"""Token counts of whole texts, looked up word by word on the map side.

A text's token count is the sum over its pre-tokens, and most pre-tokens are a
few frequent ones. A compact table of the frequent ones and their token
lengths is broadcast; each worker encodes the rest with the tokenizer library
and remembers them in a cache of bounded size. No pre-token is ever shuffled.

Pre-tokens here are the runs between ASCII white space. That is exact for
tokenizers that never join text across white space, which ``count_tokens``
checks on the tokenizer before it starts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from taxilens.llm.byte_batches import text_slices
from taxilens.session import table_path

FREQUENT_ENTRIES = 50_000
FREQUENT_KEY_CHARS = 40
CACHE_ENTRIES = 400_000
PROBES = ("a b", "It's  3 pm\n\n(ok) \t<x>", "é ñ, ß é ́x", "12 34")


def frequent_words(texts: DataFrame, column: str, entries: int, sample_rows: int) -> list[str]:
    """Words that are frequent in a sample of the rows, found with one bounded sketch.

    The sample only chooses which lengths are known in advance: a word that it
    misses is encoded by the workers, with the same result.
    """
    rows = max(texts.count(), 1)
    sample = texts.select(column).sample(min(1.0, sample_rows / rows), seed=1)
    words = sample.select(F.explode(F.split(column, r"[\x20\x09-\x0D]+")).alias("word"))
    words = words.where((F.length("word") > 0) & (F.length("word") <= FREQUENT_KEY_CHARS))
    top = words.agg(F.expr(f"approx_top_k(word, {entries}, {2 * entries})").alias("top")).first()["top"]
    return [x["item"] for x in top or []]


def count_tokens(texts: DataFrame, tokenizer_file: str, column: str = "text", sample_rows: int = 5_000,
                 entries: int = FREQUENT_ENTRIES) -> DataFrame:
    """``texts`` with two more columns: ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is a file of the ``tokenizers`` library on the Spark
    driver; its contents travel with the job. Counts are those of ``encode``
    without begin, end or other added tokens, truncation or padding. Null and
    empty texts have 0 bytes and 0 tokens. Columns that are already called
    ``n_bytes`` or ``n_tokens`` are replaced.
    """
    spark = texts.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = _load(definition)
    for probe in PROBES:
        parts = [x.decode() for x in probe.encode().split()]
        if _length(tokenizer, probe) != sum(_length(tokenizer, x) for x in parts):
            raise ValueError(f"{tokenizer_file} joins text across white space")
    words = frequent_words(texts, column, entries, sample_rows)
    lengths = [len(x.ids) for x in tokenizer.encode_batch(words, add_special_tokens=False)]
    shared = spark.sparkContext.broadcast((definition, {w.encode(): n for w, n in zip(words, lengths, strict=True)}))

    kept = [f for f in texts.schema.fields if f.name not in ("n_bytes", "n_tokens")]
    schema = T.StructType([*kept, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, frequent = shared.value
        encoder, cache = _load(text), {}
        for batch in batches:
            sizes, totals = [], []
            for _, _, data, offsets in text_slices(batch.column(column)):
                joined = data.tobytes()
                for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    sizes.append(end - start)
                    totals.append(_total(joined[start:end].split(), frequent, cache, encoder))
            arrays = [batch.column(f.name) for f in kept] + [pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return texts.mapInArrow(count, schema)


def _load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _length(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def _total(words: list[bytes], frequent: dict[bytes, int], cache: dict[bytes, int], encoder: Tokenizer) -> int:
    """Tokens of one text; encodes the words that neither table knows."""
    total, rare = 0, []
    for n, word in zip(map(frequent.get, words), words, strict=True):
        if n is None:
            rare.append(word)
        else:
            total += n
    unknown = [w for w in dict.fromkeys(rare) if w not in cache]
    if unknown:
        if len(cache) > CACHE_ENTRIES:
            cache.clear()
            unknown = list(dict.fromkeys(rare))
        coded = encoder.encode_batch([w.decode() for w in unknown], add_special_tokens=False)
        cache.update(zip(unknown, (len(x.ids) for x in coded), strict=True))
    return total + sum(map(cache.__getitem__, rare))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    counted = count_tokens(documents, path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
