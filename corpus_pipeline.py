"""Turn a folder of raw documents into a training mix.

Each stage takes what the one before has kept. ``run`` writes every stage's result as
Parquet under the session's checkpoint folder and reads it again, so that a
stage is computed once and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.llm.benchmark_leaks import drop_leaks
from taxilens.llm.repeated_passages import cut_repeats
from taxilens.llm.similar_texts import keep_one_per_group
from taxilens.llm.source_mixing import mix_corpus
from taxilens.llm.text_quality import keep_good_documents
from taxilens.session import materialize, table_path

STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_per_group),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, folder), f"corpus-{name}")
    return documents
