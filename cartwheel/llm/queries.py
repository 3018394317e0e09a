"""The corpus operations over whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import decontamination, licenses, mixing, page_text as pages
from cartwheel.llm import exact_duplicates as exact
from cartwheel.llm import near_duplicates as near
from cartwheel.llm import pseudonyms as personal
from cartwheel.llm import repeated_passages, suffix_levels, toxicity, vector_codes


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one with the same text that stays."""
    return exact.exact_duplicates(spark, _table(spark, folder, "documents"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 13 or more words that an earlier one has."""
    return (repeated_passages.parsed(_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3 : 1 : 2, takes from each document."""
    return (mixing.mixed(_table(spark, folder, "documents"), [3, 1, 2])
            .select("doc_id", "size", "source_size", "target", "taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its group of near copies and whether it stays."""
    return near.near_duplicates(_table(spark, folder, "documents"))


#: Setting of the session that holds the secret of the pseudonyms.
SECRET = "spark.cartwheel.pseudonyms.secret"


def pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal numbers and dates replaced by pseudonyms.

    Whoever knows the secret can undo them, so it has no default.
    """
    secret = spark.conf.get(SECRET, "")
    if not secret:
        raise ValueError(f"set {SECRET} to a secret of your own")
    return personal.pseudonymised(_table(spark, folder, "documents"), secret=secret)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name, with the lines that do."""
    return licenses.notices(_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 400 or more bytes that stand elsewhere too."""
    return (suffix_levels.without_repeats(_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document to be toxic."""
    return toxicity.scored(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as codes of 16 bytes, with their errors."""
    return vector_codes.compressed(_table(spark, folder, "embeddings"))
