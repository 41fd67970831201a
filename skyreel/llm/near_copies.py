"""Near copies by SimHash: fingerprints that differ in few bits are linked through BK-trees.

Fingerprints within a distance of d bits agree on at least one of d + 1 bit ranges. They are dealt
to shards by the value of each range, a shard's fingerprints form a BK-tree, and every fingerprint
searches only the trees of its own values. Each tree reports a spanning forest of its links, so a
large group of copies costs as many rows as it has members, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreel.sources.tables import stored

SHINGLE_WORDS = 3
MOST_BITS = 2
# Fingerprints in one tree; fuller shards get several trees.
TREE_SIZE = 4096
# Fingerprints whose trees one task builds after another.
TASK_ROWS = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits over XXH64 of all word shingles, repeats included, as a signed number.

    ASCII letters count as lower-case. A text of fewer words is one shingle; without words, as when
    it is null, the fingerprint is 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(shingle_words)))
    if len(words) < shingle_words:
        windows = [words]
    hashes = np.array([xxh64_intdigest(b" ".join(shingle), 42) for shingle in windows], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // (1 << 20) + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def text_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of column ``text``."""

    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(of_texts, "long")("text").alias("fingerprint")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long"), text_fingerprint(shingle_words))


class BKTree:
    """Numbers by Hamming distance; a child's key is its distance to its parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, item: int) -> None:
        node = self.root
        if node is None:
            self.root = (item, {})
            return
        while distance := (node[0] ^ item).bit_count():
            if distance not in node[1]:
                node[1][distance] = (item, {})
                return
            node = node[1][distance]

    def within(self, item: int, radius: int) -> Iterator[int]:
        """The numbers in the tree at most ``radius`` bits away; only edges that can lead there are followed."""
        waiting = [self.root] if self.root else []
        while waiting:
            own, children = waiting.pop()
            distance = (own ^ item).bit_count()
            if distance <= radius:
                yield own
            waiting.extend(child for key, child in children.items() if abs(key - distance) <= radius)


def links_of_tree(rows: list[tuple[int, int, bool]], radius: int) -> Iterator[tuple[int, int]]:
    """Links among fingerprints given with their document and whether they belong to the tree.

    Every connected document but the first of its group is linked to that one.
    """
    tree, first, root = BKTree(), {}, {}

    def top(doc: int) -> int:
        while root[doc] != doc:
            root[doc] = doc = root[root[doc]]
        return doc

    for item, doc, member in sorted(rows, key=lambda row: not row[2]):
        root.setdefault(doc, doc)
        for near in tree.within(item, radius):
            low, high = sorted((top(doc), top(first[near])))
            root[high] = low
        if member:
            tree.add(item)
            first[item] = doc
    return ((doc, top(doc)) for doc in root if top(doc) != doc)


def close_links(first_docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links that connect all fingerprints at most ``most_bits`` apart, as documents: doc, first.

    ``first_docs`` has one row per fingerprint: fingerprint, doc.
    """
    ends = [64 * i // (most_bits + 1) for i in range(most_bits + 2)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(ends, ends[1:])]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    ranges = F.array(
        *(
            F.struct(F.lit(i).alias("range"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
            for i, mask in enumerate(signed)
        )
    )
    rows = first_docs.withColumn("shard", F.explode(ranges)).select("fingerprint", "doc", "shard.*")
    sizes = rows.groupBy("range", "value").agg(F.count("*").alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / TREE_SIZE)
    # A fingerprint belongs to one tree of its shard and also searches those after it.
    visits = (
        rows.join(sizes, ["range", "value"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), trees))
        .withColumn("tree", F.explode(F.sequence("own", trees - 1)))
    )
    tasks = max(1, first_docs.count() * (most_bits + 1) // TASK_ROWS)
    schema = pa.schema([("doc", pa.int64()), ("first", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, rows = None, []
        for batch in batches:
            for *key, item, doc, member in zip(*(c.to_pylist() for c in batch.columns)):
                if key != tree:
                    yield links_batch(rows)
                    tree, rows = key, []
                rows.append((item & (1 << 64) - 1, doc, member))
        yield links_batch(rows)

    def links_batch(rows: list) -> pa.RecordBatch:
        links = list(links_of_tree(rows, most_bits)) if len(rows) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], schema=schema)

    shard = ["range", "value", "tree"]
    return (
        visits.select(*shard, "fingerprint", "doc", (F.col("own") == F.col("tree")).alias("member"))
        .repartition(tasks, *shard)
        .sortWithinPartitions(*shard)
        .mapInArrow(search, "doc long, first long")
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest document that each linked one is connected to: doc, first.

    Neighbours are pointed at the least of them, in turn for all and for the smaller ones only,
    until nothing changes; the number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.distinct(), "links")
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("doc", "first").cast("decimal(20)"))).first()) != state:
        state = now
        both = links.unionByName(links.select(F.col("first").alias("doc"), F.col("doc").alias("first")))
        least = both.groupBy("doc").agg(F.min(F.least("doc", "first")).alias("least"))
        larger = (
            both.where("first > doc").join(least, "doc").select(F.col("first").alias("doc"), F.col("least").alias("first"))
        )
        larger = larger.distinct()
        smallest = larger.groupBy("doc").agg(F.min("first").alias("least"))
        smaller = larger.join(smallest, "doc").select(F.explode(F.array("doc", "first")).alias("doc"), F.col("least").alias("first"))
        links = stored(smaller.where("doc != first").distinct(), "links")
    return links


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and group of every row of ``docs``: doc_id, fingerprint (long), component_id.

    component_id is the smallest doc_id that links of at most ``most_bits`` differing bits lead to.
    Repeated rows share it. Rows without a doc_id link nothing and get the group of an equal
    fingerprint, or null. An empty table gives no rows.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    first_docs = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
    groups = connected(close_links(first_docs.where("doc is not null"), most_bits))
    components = first_docs.join(groups, "doc", "left").select(
        "fingerprint", F.coalesce("first", "doc").alias("component_id")
    )
    return found.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, all columns kept.

    It is the one with the smallest doc_id; rows without an id come last, then the text's hash decides.
    Here fingerprints are linked, not ids, so rows without an id belong to groups like all others, and
    different texts under one id are apart. Of a row stored several times any one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    found = stored(docs.select(key, text_fingerprint()), "fingerprints")
    groups = connected(close_links(found.select("fingerprint", F.col("fingerprint").alias("doc")).distinct()))
    kept = (
        found.join(groups, found["fingerprint"] == groups["doc"], "left")
        .groupBy(F.coalesce("first", "fingerprint").alias("group"))
        .agg(F.min("key").alias("key"))
    )
    rows = docs.select(F.struct("*").alias("doc"), key).dropDuplicates(["key"])
    return rows.join(kept, "key", "leftsemi").select("doc.*")
