"""Keyed merges: latest row per key and batch upserts.

Latest-row merges are associative and commutative: taking the greatest (order column, rest of
row) per key gives the same table whatever the order or split of the batches, and exact
repeats collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, all columns kept.

    Ties on ``order_col`` are broken by the remaining columns, so the choice is deterministic
    and independent of row order; exact repeats collapse.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = df.groupBy(*keys).agg(F.max(F.struct(order_col, *rest)).alias("_best"))
    return best.select(*keys, "_best.*").select(*df.columns)


def merge_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Merge ``batch`` into ``target`` keeping the latest row per key."""
    return latest_by_key(target.unionByName(batch), keys, order_col)


def resolve_batch(batch: DataFrame, keys: Sequence[str], order_by: str | None = None) -> DataFrame:
    """One row per key of ``batch``.

    Identical repeated rows count once. Different rows for one key are resolved by the
    greatest ``order_by`` when given; otherwise the plan raises an error when it runs.
    """
    keys = list(keys)
    if order_by is not None:
        return latest_by_key(batch, keys, order_by)
    rest = [c for c in batch.columns if c not in keys]
    grouped = batch.distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_versions"), F.first(F.struct(*rest)).alias("_row")
    )
    # The check is folded into the first key so that column pruning cannot remove it.
    first_key = keys[0]
    guarded = F.when(
        F.col("_versions") > 1,
        F.raise_error(F.concat(F.lit("conflicting batch rows for key "), F.to_json(F.struct(*keys)))),
    ).otherwise(F.col(first_key))
    return grouped.select(guarded.alias(first_key), *keys[1:], "_row.*").select(*batch.columns)


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Batch rows replace target rows with the same key, new keys are added, other rows stay.

    Applying the same batch twice changes nothing. Write the result to a new location: a
    table must not be overwritten while it is being read. ``unique_keys`` declares that the
    batch already holds one row per key (as a grouped streaming result does) and skips the
    duplicate resolution.
    """
    keys = list(keys)
    resolved = batch if unique_keys else resolve_batch(batch, keys, order_by)
    # Keys compare null-safely: a NULL key part is a value like any other.
    batch_keys = resolved.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    same_key = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    kept = target.join(batch_keys, same_key, "left_anti")
    return kept.unionByName(resolved.select(*target.columns))
