"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. The trie is found by peeling: starting at the greatest
depth, the conversations that end there join the nodes that survive from below, equal ones become
one node, and every node goes on without its last turn. Members, children, leaves and saved text are
added up on the way, so no node is visited twice.

Level after level is a step of Spark only as deep as many conversations share their openings. Below,
whatever follows one opening is small, and a single task peels it to the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreel.sources.tables import stored

# What may follow one opening in a single task: conversations, and their turns without the longest one's.
TASK_CONVERSATIONS = 500
TASK_TURNS = 200_000
# Conversation ids in one part of a node's list of ids.
LIST_PART = 4096

PATH = "array<struct<node: binary, chars: int>>"
NODE = (
    f"path {PATH}, node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_chars long"
)


def turn_path(turns: list[dict] | None) -> list[dict]:
    """Each turn's node, as a digest of all turns so far, and its number of code points."""
    path, node = [], b""
    for turn in turns or []:
        role, text = (turn or {}).get("role") or "", (turn or {}).get("text") or ""
        parts = [part.encode("utf-8", "surrogatepass") for part in (role, text)]
        node = hashlib.sha256(node + len(parts[0]).to_bytes(8, "little") + b"".join(parts)).digest()[:16]
        path.append({"node": node, "chars": len(text)})
    return path


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """conv_id and path of every row of ``conversations`` (conv_id, turns: array of role and text)."""
    kind = pa.list_(pa.struct([("node", pa.binary()), ("chars", pa.int32())]))
    paths = F.arrow_udf(lambda turns: pa.array([turn_path(t.as_py()) for t in turns], kind), PATH)
    return conversations.select(F.col("conv_id").cast("long"), paths("turns").alias("path"))


def peel(rows: list[dict], floor: int) -> Iterator[dict]:
    """All nodes deeper than ``floor``, for paths with conv_id and n_convs that agree up to there."""
    ends: dict[int, list[dict]] = {}
    for row in rows:
        ends.setdefault(len(row["path"]), []).append(row)
    above: dict[bytes, dict] = {}
    for depth in range(max(ends), floor, -1):
        level, above = above, {}
        for row in ends.get(depth, []):
            node = level.setdefault(row["path"][-1]["node"], {"path": row["path"], **NO_MEMBERS})
            add(node, row["conv_id"], row["n_convs"])
        for digest, node in level.items():
            path = node["path"]
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_chars"] += (node["n_convs"] - 1) * path[depth - 1]["chars"]
            parent = path[depth - 2]["node"] if depth > 1 else b""
            # Only nodes that go on to be stripped by Spark need the rest of their path.
            yield node | {
                "node": digest, "parent": parent, "depth": depth, "path": path[:floor] if depth == floor + 1 else None
            }
            if depth > floor + 1:
                stripped = above.setdefault(parent, {"path": path, **NO_MEMBERS})
                add(stripped, node["conv_id"], node["n_convs"])
                stripped["n_children"] += 1
                stripped["n_leaves"] += node["n_leaves"]
                stripped["saved_chars"] += node["saved_chars"]


NO_MEMBERS = {"conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_chars": 0}


def add(node: dict, conv_id: int, n_convs: int) -> None:
    """Count ``n_convs`` more members, of which ``conv_id`` is the smallest."""
    node["conv_id"] = conv_id if node["conv_id"] is None else min(node["conv_id"], conv_id)
    node["n_convs"] += n_convs


def shared_depth(ends: DataFrame) -> int:
    """The least power of two from which on single tasks can peel what follows any opening."""
    longest = ends.agg(F.max(F.size("path"))).first()[0] or 0
    depths = [1 << i for i in range(longest.bit_length())]
    depth = F.explode(F.array(*map(F.lit, depths or [1]))).alias("depth")
    turns = F.size("path") - F.col("depth")
    crowded = (
        ends.select("path", depth)
        .where(turns > 0)
        .groupBy("depth", F.element_at("path", F.col("depth"))["node"])
        .agg(F.count("*").alias("n"), (F.sum(turns) - F.max(turns)).alias("turns"))
        .where((F.col("n") > TASK_CONVERSATIONS) | (F.col("turns") > TASK_TURNS))
    )
    return 2 * (crowded.agg(F.max("depth")).first()[0] or 0) or 1


def last(path: str, field: str, otherwise: Column) -> Column:
    """A field of the last turn of a path, or ``otherwise`` if it has none."""
    return F.when(F.size(path) > 0, F.element_at(path, -1)[field]).otherwise(otherwise)


def conversation_trie(paths: DataFrame) -> DataFrame:
    """The trie of ``paths``, a stored table from :func:`conversation_paths`.

    One row per node: node and parent (digests; the root, which has no turn, is the empty one and its
    parent null), depth, conv_id (the smallest member), parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, itself included) and saved_chars (code points that need
    not be stored again, over the subtree). Null roles and texts are empty ones, and a conversation
    without turns is a member of the root. Rows without a conv_id, and empty tables, give no node. A
    conversation's turns must fit in a task's memory; their number is not limited otherwise.
    """
    spark = paths.sparkSession
    # Equal conversations are one from here on.
    members = (F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    ends = stored(paths.where("conv_id is not null").groupBy("path").agg(*members), "conversation-ends")
    floor = shared_depth(ends)
    schema = spark.createDataFrame([], NODE).schema

    def peel_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(peel(rows.to_pylist(), floor)), to_arrow(schema))

    deep = ends.where(F.size("path") > floor).groupBy(F.element_at("path", F.lit(floor))["node"])
    levels = [stored(deep.applyInArrow(peel_group, schema), "trie-nodes")]
    stripped = levels[0].where(F.col("depth") == floor + 1)
    own = ("path", "conv_id", "n_convs", F.lit(0).alias("n_children"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_chars"))
    for depth in range(floor, -1, -1):
        survivors = stripped.select("path", "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_chars")
        sums = (F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars"))
        merged = ends.where(F.size("path") == depth).select(*own).unionByName(survivors)
        nodes = merged.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *sums)
        nodes = nodes.select(
            F.slice("path", 1, max(depth - 1, 0)).alias("path"),
            last("path", "node", F.lit(b"")).alias("node"),
            (F.lit(b"") if depth == 1 else F.element_at("path", F.lit(depth - 1))["node"] if depth else F.lit(None))
            .cast("binary")
            .alias("parent"),
            F.lit(depth).cast("long").alias("depth"),
            "conv_id",
            "n_convs",
            "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_chars") + (F.col("n_convs") - 1) * last("path", "chars", F.lit(0))).alias("saved_chars"),
        )
        stripped = stored(nodes, "trie-nodes")
        levels.append(stripped)
    nodes = reduce(DataFrame.unionByName, levels).drop("path")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left")


def to_arrow(schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def ended_lists(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids: node, ends_sha256.

    The ids are written in decimal, ascending and joined by commas. They are joined in parts of
    bounded size and then hashed one part after another, so a long list never lies in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != node:
                    done.append((node, state))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield hashes(done)
        yield hashes([(node, state)])

    def hashes(done: list) -> pa.RecordBatch:
        rows = [(node, state.hexdigest()) for node, state in done if state]
        columns = zip(*rows) if rows else ([], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.binary(), pa.string()))], ["node", "ends_sha256"]
        )

    part = F.floor(F.col("conv_id") / LIST_PART).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return (
        paths.where("conv_id is not null")
        .groupBy(last("path", "node", F.lit(b"")).alias("node"), part)
        .agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "part")
        .select("node", "ids")
        .mapInArrow(digest, "node binary, ends_sha256 string")
    )
