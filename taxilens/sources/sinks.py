"""Writers for results and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "error") -> None:
    """Write a CSV folder; by default without a header and failing if it exists.

    Text is written as it is: Spark's CSV writer would otherwise strip outer
    spaces from every field. In a table of one column, a null would be an empty
    line, which readers skip, so it is written as a quoted empty field.
    """
    if len(df.columns) == 1:
        df = df.select(F.coalesce(df[0].cast("string"), F.lit("")).alias(df.columns[0]))
    (df.write.mode(mode).option("header", header).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_table(df: DataFrame, path: str, mode: str = "error",
                partition_by: list[str] | None = None) -> None:
    """Write a Parquet table; fails if it exists unless another mode is given."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
