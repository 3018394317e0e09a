"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

``run(spark, folder)`` takes the documents of a folder through all stages. Each
stage reads what the one before has written, so a stage that fails can be run
again by itself. All stages but the last return the columns they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import decontamination, mixing, toxicity
from cartwheel.llm.exact_duplicates import DigestIndex
from cartwheel.llm.near_duplicates import near_duplicates
from cartwheel.llm.rows import without
from cartwheel.session import work_dir

#: Weights of the sources in the mix, in turn by name.
WEIGHTS = [3, 1, 2]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return toxicity.accepted(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return DigestIndex(spark, work_dir(spark, "digests")).new_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies; those without an id stay."""
    return without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its budget; adds epoch, which counts a document's copies."""
    return mixing.mixture(docs, WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the folder after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/stage-{number}")
        docs = spark.read.parquet(f"{target}/stage-{number}")
    return docs
