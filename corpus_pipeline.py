"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.llm import jobs
from keyfold.session import work_folder

STAGES = [
    ("quality rules", jobs.keep_good),
    ("near copies", jobs.keep_one_copy),
    ("benchmark text", jobs.drop_benchmarks),
    ("secrets", jobs.hide_secrets),
    ("tokens", jobs.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's rows. Each stage reads what the one before has written to the shared folder."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
