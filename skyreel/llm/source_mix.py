"""Mixing sources to target weights: copies of documents chosen by pivotal dependent rounding.

Every document of a source starts with the same fractional number of copies, its source's target
over its size. Documents are paired, and words are moved at random between the fractions of a pair
until one is a whole number; no pair changes the source's total or a document's expected copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# Documents, or residuals of earlier groups, rounded together in one task.
GROUP_ROWS = 4096


def sized(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, source and size, its number of words (null text: 0)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "source").agg(F.sum(size).alias("size"))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES
) -> DataFrame:
    """Words to take from each source: source, source_size, documents, target.

    Sources in ascending order, null last, get ``weights`` in turn and divide ``share`` of all
    words by them. No target exceeds ``most_copies`` times its source; what others can't take is
    divided again by weight, until none is above.
    """
    # The windows hold one row per source.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumns({"weight": F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int"))})
        .withColumns({"cap": F.col("source_size") * most_copies})
    )
    # Those that reach their cap first stand first; level is the words per weight if all before are capped.
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - before) / weight_left
    capped = F.col("cap") <= F.col("level") * F.col("weight")
    return (
        sources.withColumn("level", level)
        .withColumn("final_level", F.max(F.when(~capped, F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            "documents",
            F.when(capped, F.col("cap")).otherwise(F.col("final_level") * F.col("weight")).cast("double").alias("target"),
        )
    )


def pivot(part: np.ndarray, mass: np.ndarray, random: np.random.Generator) -> int:
    """Make all fractions in ``part`` 0 or 1 but for one, whose place is returned (-1: none).

    Pairs keep the sum of part * mass, and every fraction its expected value.
    """
    carry = -1
    for i in range(len(part)):
        if part[i] in (0.0, 1.0):
            continue
        if carry < 0:
            carry = i
            continue
        a, b = part[carry] * mass[carry], part[i] * mass[i]
        to_carry, from_carry = min(mass[carry] - a, b), min(a, mass[i] - b)
        moved = to_carry if random.random() * (to_carry + from_carry) < from_carry else -from_carry
        for k, words in ((carry, a + moved), (i, b - moved)):
            part[k] = words / mass[k]
            if min(part[k], 1 - part[k]) < 1e-9:
                part[k] = round(part[k])
        if part[carry] in (0.0, 1.0):
            carry = i if part[i] not in (0.0, 1.0) else -1
    return carry


def settle(part: np.ndarray, mass: np.ndarray, last: int, random: np.random.Generator) -> None:
    """Round the last fraction at random and make up for the words that adds or drops.

    One document after another changes sides, each time the one that brings the total nearest.
    """
    rounded = float(random.random() < part[last])
    over = (rounded - part[last]) * mass[last]
    part[last] = rounded
    while True:
        changes = mass * (1 - 2 * part)
        best = int(np.argmin(np.abs(over + changes)))
        if abs(over + changes[best]) >= abs(over):
            break
        part[best], over = 1 - part[best], over + changes[best]


def round_group(rows: pa.Table, final: bool) -> pa.Table:
    """Round one group; its residual keeps a null ``copies`` unless this is the source's last group."""
    rows = rows.combine_chunks().sort_by([("doc_id", "ascending"), ("size", "ascending")])
    part = rows["part"].to_numpy().copy()
    size = np.array(rows["size"])
    mass = np.maximum(size, 1).astype(float)
    random = np.random.default_rng([int(size.sum()), len(size), rows["node"][0].as_py()])
    left = pivot(part, mass, random)
    if left >= 0 and final:
        settle(part, mass, left, random)
        left = -1
    copies = np.array(rows["whole"]) + np.round(part).astype("int32")
    columns = {"copies": pa.array(copies, pa.int32(), mask=np.arange(len(part)) == left), "part": pa.array(part)}
    for name, values in columns.items():
        rows = rows.set_column(rows.column_names.index(name), name, values)
    return rows


def choose_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``sizes`` comes from ``sized`` and ``targets`` from ``source_targets``. Groups of a source are
    rounded in parallel and leave one fraction each; those meet in fewer groups, level by level,
    and at last in the source's first group. Documents without words count as one word among
    themselves. The same documents always get the same copies.
    """
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    fraction = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumnRenamed("source", "of_source")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.pmod(F.xxhash64("doc_id", "size"), groups).alias("node"),
        F.floor(fraction).cast("int").alias("whole"),
        F.lit(None).cast("int").alias("copies"),
        (fraction - F.floor(fraction)).alias("part"),
    )

    def rounded(groups: DataFrame, final: bool) -> DataFrame:
        in_source = groups.groupBy("source", F.col("size") == 0, "node")
        return in_source.applyInArrow(lambda group: round_group(group, final), rows.schema)

    first, waiting, done = rows.where("node = 0"), rows.where("node > 0"), []
    last_node = (targets.agg(F.max(groups)).first()[0] or 1) - 1
    while last_node > 0:
        level = stored(rounded(waiting, final=False), "mix-level")
        done.append(level.where("copies is not null"))
        residuals = level.where("copies is null").withColumn("node", F.floor(F.col("node") / GROUP_ROWS))
        first, waiting = first.unionByName(residuals.where("node = 0")), residuals.where("node > 0")
        last_node //= GROUP_ROWS
    result = rounded(first, final=True)
    for level in done:
        result = result.unionByName(level)
    return result.drop("node", "whole", "part")


def mix_sources(docs: DataFrame) -> DataFrame:
    """Size, target and copies of each document of ``docs`` (doc_id, text, source).

    Rows that share a doc_id and a source count as one document. Null sources form a source of
    their own, and an empty table gives no rows.
    """
    sizes = stored(sized(docs), "mix-sizes")
    return choose_copies(sizes, source_targets(sizes))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    copies = mix_sources(docs).select(
        F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), F.col("copies").alias("taken_copies")
    )
    packed = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("taken_id")) & F.col("doc.source").eqNullSafe(F.col("taken_source"))
    return (
        packed.join(copies.where("taken_copies > 0"), same)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "taken_copies")))
        .select("doc.*")
    )
