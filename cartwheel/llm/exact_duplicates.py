"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text seen so far: the SHA-256 of
the normalised text and the doc_id that stays for it, bucketed and sorted by
digest. New documents are matched by a sort-merge join that reads the buckets
as they are; digests that the index lacks are appended.

Texts are equal when identical after every run of blanks, tabs and line breaks
becomes one blank. Null counts as empty text. Of equal new texts the smallest
doc_id stays (a null one only if there is no other), unless the index already
has the text. Of rows that agree in text and doc_id, one stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.rows import whole
from cartwheel.session import checkpoint_root, work_dir

DIGEST = "text_sha256"


def digest(text: Column | str) -> Column:
    """SHA-256 of the normalised text, as lowercase hex."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


class DigestIndex:
    """Digests of all texts added so far, kept below ``path``.

    ``buckets`` counts for a new index only: its number of buckets is stored with
    it, because files dealt to other buckets would not be found again.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path
        settings = f"{path}/_settings"  # readers of the folder skip names that begin like this
        spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.mode("ignore").json(settings)
        self.buckets = buckets = spark.read.schema("buckets int").json(settings).first().buckets
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({DIGEST} STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> DataFrame:
        """Append the texts that are new and say for each document which one stays.

        Needs doc_id and text. Returns doc_id, keep_id, group_size (rows of
        this call with the same text), kept and text_sha256 for every row.
        Adding the same documents again gives the same answer.
        """
        checkpoint_root(self.spark)
        digests = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                   digest(F.col("text").cast("string")).alias(DIGEST)).checkpoint()
        groups = digests.groupBy(DIGEST).agg(F.min("doc_id").alias("keep_id"),
                                             F.count("*").alias("group_size"))
        (groups.join(self.rows(), DIGEST, "left_anti").select(DIGEST, "keep_id")
         .write.format("parquet").mode("append").bucketBy(self.buckets, DIGEST).sortBy(DIGEST)
         .option("path", self.path).saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)
        answers = groups.drop("keep_id").join(self.rows(), DIGEST)
        copy = F.row_number().over(Window.partitionBy(DIGEST, "doc_id").orderBy(F.lit(1)))
        return (digests.withColumn("copy", copy).join(answers, DIGEST)
                .select("doc_id", "keep_id", "group_size",
                        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                        DIGEST))

    def new_documents(self, documents: DataFrame) -> DataFrame:
        """Append the texts that are new and return only the rows that stay."""
        self.add(documents)
        # Digest and id together spread a large group of copies over many tasks.
        held = self.rows().select(F.xxhash64(DIGEST, "keep_id").alias("held"), DIGEST, "keep_id")
        rows = whole(documents, id=F.col("doc_id").cast("long"), text_digest=digest(F.col("text").cast("string")))
        same = (F.col("text_digest") == F.col(DIGEST)) & (
            (F.col("id") == F.col("keep_id")) | (F.col("id").isNull() & F.col("keep_id").isNull()))
        copy = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(1)))
        return (rows.withColumn("key", F.xxhash64("text_digest", "id")).join(held, (F.col("key") == F.col("held")) & same)
                .withColumn("copy", copy).where("copy = 1").select("row.*"))


def exact_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """For each document, which document with the same text stays; see ``DigestIndex.add``."""
    return DigestIndex(spark, work_dir(spark, "digests")).add(documents)
