"""Row-level changes on tables held as DataFrames.

Parquet tables take no ``UPDATE``/``DELETE``/``MERGE``; these operators
compute the changed table as a new DataFrame, to be published with
:mod:`cartwheel.sinks.tables`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def update_rows(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Set the columns of ``updates`` on rows with a matching key.

    ``updates`` holds ``key`` plus the columns to set, at most one row per
    key. A matched row takes the update's value even when it is null; keys
    without a row in ``table`` add nothing.
    """
    set_cols = [c for c in updates.columns if c != key]
    renamed = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in set_cols],
                             F.lit(True).alias("_matched"))
    joined = table.join(renamed, key, "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in set_cols else F.col(c)
        for c in table.columns
    ])


def delete_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose key is not in ``keys`` (an anti join).

    Null keys in ``table`` never match and are kept.
    """
    kept = table.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return kept.select(*table.columns)


def cascade_delete(parent: DataFrame, child: DataFrame, keys: DataFrame,
                   key: str) -> tuple[DataFrame, DataFrame]:
    """Delete the same key set from a parent table and its child lines."""
    return delete_rows(parent, keys, key), delete_rows(child, keys, key)


def pick_keys(table: DataFrame, predicate, key: str, n: int) -> DataFrame:
    """The n smallest keys matching ``predicate``, ranked from 1.

    Planned as a per-partition top-n and a merge, never a full sort; only the
    n picked keys reach the single-partition ranking window.
    """
    picked = table.where(predicate).select(key).orderBy(key).limit(n)
    return picked.select(key, F.row_number().over(Window.orderBy(key))
                         .cast("int").alias("pick_rank"))


def diff_snapshots(old: DataFrame, new: DataFrame, key: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Insert, update and delete records that turn ``old`` into ``new``.

    ``I``: key only in ``new`` (values from new). ``D``: key only in ``old``
    (key set, other columns null). ``U``: key in both and some column differs
    (values from new); null equals null. Unchanged keys give no record.
    """
    columns = list(columns or [c for c in old.columns if c != key])
    o = old.select(key, *[F.col(c).alias(f"_old_{c}") for c in columns],
                   F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns],
                   F.lit(True).alias("_in_new"))
    both = o.join(n, key, "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
    op = (F.when(in_new & ~in_old, "I")
          .when(in_old & ~in_new, "D")
          .when(changed, "U"))
    return (both.select(op.alias("op"), key,
                        *[F.col(f"_new_{c}").alias(c) for c in columns])
            .where(F.col("op").isNotNull()))
