"""CSV readers, including files that start with junk lines.

Spark's CSV reader cannot skip leading lines, and a file with a junk first
line would otherwise lend that line to the column names. These readers
promote a chosen line to the header and parse the remaining lines as CSV with
``from_csv``, so the parse runs on executors like any other CSV read.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# RFC 4180 CSV: comma separated, double quotes enclose a field, a doubled
# quote inside a quoted field stands for one quote.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}


def read_csv_with_header(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """CSV whose first line names the columns; every column stays text.

    An empty unquoted field is null and a quoted empty field ("") is empty
    text, so both survive a write and read round trip. (The null marker is
    set to a NUL character, which never occurs in text fields, so that Spark
    does not also turn quoted empty fields into null.)
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("sep", sep).option("quote", '"').option("escape", '"')
            .option("nullValue", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("multiLine", False).csv(path))


def _header_names(header_line: str, sep: str) -> list[str]:
    return next(csv.reader(io.StringIO(header_line), delimiter=sep, quotechar='"'))


def _ddl(names: list[str]) -> str:
    return ", ".join(f"`{n.replace('`', '``')}` string" for n in names)


def parse_lines_after_preamble(lines: DataFrame, skip: int = 1, sep: str = ",",
                               line_no: str = "line_no", text: str = "line_text") -> DataFrame:
    """Parse numbered lines of one CSV file whose first ``skip`` lines are junk.

    Line ``skip + 1`` names the columns; every later line is one data row,
    even one equal to the junk or header line. Only the header line reaches
    the Spark driver.
    """
    header = lines.where(F.col(line_no) == skip + 1).select(text).first()
    if header is None:
        raise ValueError("the file has no header line after its preamble")
    names = _header_names(header[0], sep)
    parsed = F.from_csv(F.col(text), _ddl(names), {**CSV_OPTIONS, "sep": sep})
    return (lines.where(F.col(line_no) > skip + 1)
            .select(parsed.alias("r")).select(*[F.col("r").getField(n).alias(n) for n in names]))


def read_csv_after_preamble(spark: SparkSession, path: str | list[str], skip: int = 1,
                            sep: str = ",") -> DataFrame:
    """Read CSV files that each begin with ``skip`` junk lines, then a header.

    The files are read as text with their file path and split offset. Lines
    of each file's first split are numbered in file order (rows of one split
    keep their order and ``monotonically_increasing_id`` increases within a
    split), so only those first splits are ranked. Quoted fields that span
    lines are not supported.
    """
    text = (spark.read.text(path)
            .select(F.col("value").alias("line_text"),
                    F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"))
            .withColumn("seq", F.monotonically_increasing_id()))
    first = text.where(F.col("block") == 0).withColumn(
        "line_no", F.row_number().over(Window.partitionBy("file").orderBy("seq")))
    header = first.where(F.col("line_no") == skip + 1).select("line_text").first()
    if header is None:
        raise ValueError("no header line after the preamble")
    names = _header_names(header[0], sep)
    data = (first.where(F.col("line_no") > skip + 1).select("line_text")
            .unionByName(text.where(F.col("block") > 0).select("line_text")))
    parsed = F.from_csv(F.col("line_text"), _ddl(names), {**CSV_OPTIONS, "sep": sep})
    return data.select(parsed.alias("r")).select(*[F.col("r").getField(n).alias(n) for n in names])
