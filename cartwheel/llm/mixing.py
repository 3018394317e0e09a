"""Mix sources to target weights by exact word budgets.

Each document gets a random key by hashing its id. Within a source, documents
are ordered by that key; running sums of their sizes tell how many words come
before each document, and the source is cut where its budget is used up. A
budget above the source's size takes the whole source again first.

The order is split into key ranges, so that a source that holds most documents
still spreads over many tasks: sums per range first, then sums within ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.rows import whole
from cartwheel.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: Key ranges of a source.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: list[int]) -> DataFrame:
    """Give the sources, ordered by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    options = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(options, (place % len(weights) + 1).cast("int")))


def budgets(sources: DataFrame, share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Each source's target, from source, source_size and weight.

    All targets add up to ``share`` times all sizes and follow the weights,
    but none exceeds ``repeats`` times its source; what is above that goes to
    the others by weight. So every target is the smaller of its limit and a
    common level times its weight. With sources ordered by limit per weight,
    those before some point are at their limit, and the level is what they
    leave, per weight of the rest. The table has one row per source.
    """
    limit = F.col("source_size") * F.lit(float(repeats))
    order = Window.orderBy((F.col("limit") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.sum("limit").over(order) + F.col("limit"))
             / F.sum("weight").over(rest))
    return (sources.withColumn("limit", limit).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
            .select("source", "source_size", "weight", "target"))


def mixed(documents: DataFrame, weights: list[int], share: float = 1.5, repeats: float = 2.0,
          seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document.

    Needs doc_id, source and text. Returns one row per document: doc_id,
    source, size (its words), source_size, target (its source's) and taken.
    ``taken`` is a multiple of the size, but for the one document per source
    where the budget ends. Null sources count as one source, null texts as
    empty. The same documents and seed always give the same mix.
    """
    checkpoint_root(documents.sparkSession)
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    sizes = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text").cast("string")).alias("size"), key.alias("key")
    ).withColumn("part", F.pmod(F.shiftright("key", 52), F.lit(RANGES))).checkpoint()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = budgets(cycled_weights(totals, weights), share, repeats)
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("before_part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
             .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("source").alias("of"), F.col("part").alias("of_part"), "before_part",
                     "source_size", "target"))
    within = (Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    before = F.col("before_part") + F.col("before_here")
    last = F.least("size", F.greatest(F.lit(0), budget - whole * F.col("source_size") - before))
    return (sizes.withColumn("before_here", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (whole * F.col("size") + last).cast("long").alias("taken")))


def mixture(documents: DataFrame, weights: list[int], share: float = 1.5, repeats: float = 2.0,
            seed: int = 17) -> DataFrame:
    """The documents of the mix, one row for each time a document is taken.

    Adds epoch (from 1). Where a source's budget ends within a document, the
    last copy is cut after the words that remain. Documents without words and
    those that the mix has no room for are left out. Rows that share a doc_id
    also share one decision, that of the row with most words taken.
    """
    taken = (mixed(documents, weights, share, repeats, seed)
             .groupBy(F.col("doc_id").alias("of"), F.col("source").alias("of_source"), F.col("size").alias("of_size"))
             .agg(F.max("taken").alias("taken")).where("taken > 0"))
    text = F.col("text").cast("string")
    rows = whole(documents, id=F.col("doc_id").cast("long"), source=F.col("source").cast("string"), size=word_count(text))
    text, left = F.col("row.text").cast("string"), F.col("taken") - (F.col("number") - 1) * F.col("size")
    pieces = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.when(left < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")).otherwise(text)
    return (rows.join(taken, F.col("id").eqNullSafe(F.col("of")) & F.col("source").eqNullSafe(F.col("of_source"))
                      & (F.col("size") == F.col("of_size")))
            .withColumn("number", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
            .select(*(cut.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "epoch"),
                    F.col("number").alias("epoch")))
