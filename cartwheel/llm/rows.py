"""Keep whole rows through joins, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def whole(documents: DataFrame, **computed) -> DataFrame:
    """Each row as one struct ``row``, beside computed columns; ``row.*`` gives it back."""
    return documents.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in computed.items()))


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids.doc_id``; rows without one stay."""
    dropped = ids.select(F.col("doc_id").alias("dropped")).distinct()
    return (whole(documents, id=F.col("doc_id").cast("long"))
            .join(dropped, F.col("id") == F.col("dropped"), "left_anti").select("row.*"))


def small_batches(spark: SparkSession, size: str = "8m") -> None:
    """Send texts to Python workers in batches of about ``size``.

    A worker and its executor each hold several batches at a time, so this
    setting of the session bounds their memory, whatever the texts' lengths.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
