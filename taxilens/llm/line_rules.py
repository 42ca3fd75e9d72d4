"""Quality rules over words, symbols and lines, with line frequency across documents.

Everything is a built-in column expression or an aggregation. Two parts:

- ``base_measures`` looks at each text alone.
- ``line_depletion`` hashes normalised lines, counts the distinct documents of
  a host that hold each line, and tells which share of a document's words is
  left when lines above the limit are removed.

``apply_line_rules`` joins both, and gives the texts without these lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.session import table_path

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words covered by a window of ``width`` words that occurs twice or more.

    Windows are compared by 64-bit hash. Positions are only worked out for
    texts in which some window repeats.
    """
    def covered(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _bind(keyed, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return _bind(places, lambda p: _total(F.transform(p, lambda at, k: F.least(
            F.lit(width), F.coalesce(F.get(p, k + 1) - at, F.lit(width))).cast("bigint"))))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    repeats = _bind(_bind(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("bigint")))
    return F.when(F.size(words) > width, repeats).otherwise(F.lit(0).cast("bigint"))


def base_measures(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``documents`` with the measures of each text by itself, and ``base_failed``.

    ``n_words``; ``word_chars`` (code points inside words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line of the text);
    ``n_repeat_words`` (words in repeated three-word windows). A null text
    counts as empty: all measures 0, and it fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    measured = documents.withColumns({
        "_words": F.array_remove(F.split(text, f"{SPACE}+"), ""),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
    })
    measured = measured.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "n_repeat_words": _bind(F.col("_words"), lambda words: repeated_window_words(words)),
    }).drop("_words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def plain_line(line: Column) -> Column:
    """A line in lower case with white space collapsed, as lines are compared."""
    return F.trim(F.regexp_replace(F.lower(line), f"{SPACE}+", " "))


def line_depletion(documents: DataFrame, host: str = "source", max_documents: int = 100) -> DataFrame:
    """Per ``doc_id``: ``line_words``, ``common_words``, the words in lines above the limit, and ``common_lines``, their hashes.

    Lines are compared in lower case with white space collapsed. A line is
    common when more than ``max_documents`` distinct documents of one host
    hold it. Null is a host of its own. Documents without words have no row.
    """
    line = F.explode(F.split("text", "\n"))
    lines = documents.select("doc_id", F.col(host).alias("host"), line.alias("line"))
    lines = lines.select("doc_id", "host", plain_line(F.col("line")).alias("line")).where(F.length("line") > 0)
    lines = lines.select("doc_id", "host", F.xxhash64("line").alias("line"),
                         (1 + F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))).alias("words"))
    held = lines.groupBy("host", "line", "doc_id").agg(F.sum("words").alias("words"))
    common = held.groupBy("host", "line").count().where(F.col("count") > max_documents)
    common = common.select(F.col("host").alias("common_host"), F.col("line").alias("common_line"))
    marked = held.join(common, held["host"].eqNullSafe(common["common_host"]) & (held["line"] == common["common_line"]), "left")
    return marked.groupBy("doc_id").agg(
        F.sum("words").alias("line_words"),
        F.sum(F.when(F.col("common_line").isNotNull(), F.col("words")).otherwise(0)).alias("common_words"),
        F.collect_set("common_line").alias("common_lines"))


def apply_line_rules(documents: DataFrame, host: str = "source", max_documents: int = 100, min_left_percent: int = 30) -> DataFrame:
    """``documents`` with all measures, ``common_words``, the verdict ``kept`` and ``left_text``, the text without common lines.

    A document is rejected if it fails the base rules, or if less than
    ``min_left_percent`` of its words are left without common lines. Repeated rows count as one document and each
    get its verdict. Columns that have the name of a result are replaced, others stay.
    """
    lines = line_depletion(documents, host, max_documents).withColumnsRenamed({c: f"_{c}" for c in ("line_words", "common_words", "common_lines")})
    judged = base_measures(documents).join(lines, "doc_id", "left")
    left = F.coalesce(100 * (F.col("_line_words") - F.col("_common_words")) >= min_left_percent * F.col("_line_words"), F.lit(True))
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_common_lines", F.xxhash64(plain_line(line))))
    judged = judged.withColumn("left_text", F.when(F.size("_common_lines") > 0, F.array_join(rest, "\n")).otherwise(F.col("text")))
    judged = judged.withColumns({"common_words": F.coalesce("_common_words", F.lit(0)), "kept": ~F.col("base_failed") & left})
    return judged.drop("_line_words", "_common_words", "_common_lines")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "source")
    return apply_line_rules(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "common_words")
