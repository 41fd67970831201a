"""Packing documents into fixed-length training sequences with as few sequences as possible.

Pieces are interchangeable if they are equally long, so the packing is planned on the histogram of
lengths, which never has more rows than a sequence has tokens. Martello and Toth's dominance
criterion first fixes sequences that are at least as good as any alternative, most of them exact
fits; best fit packs what remains. The plan is then dealt to the pieces by length and number.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.llm.encoding import encoder
from skyreel.sources.tables import stored

SEQUENCE_TOKENS = 4096
# Up to so many counts (of pieces by length and task, about 20 MB) are sent to all executors.
SENT_COUNTS = 1_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS, id_type: str | None = None
) -> DataFrame:
    """Encode whole texts (null: empty), add ``end_id`` and cut what exceeds ``capacity`` tokens.

    ``number`` counts the pieces of one length within ``part``, the task that made them. With
    ``id_type``, a numpy type such as ``<u2``, each piece has its ids too, as numbers of that type.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in batch.column(1))):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + capacity)]
                    length = len(own) // 4
                    row = (doc_id, piece, start, length, zlib.crc32(own), part, seen[length])
                    rows.append((*row, converted(own, id_type)) if id_type else row)
                    seen[length] += 1
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        + [("ids_crc32", pa.int64()), ("part", pa.int32()), ("number", pa.int64())]
        + [("ids", pa.binary())] * bool(id_type)
    )
    columns = PIECE_SCHEMA + ", ids binary" * bool(id_type)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)


def converted(ids: bytes, id_type: str) -> bytes:
    """Little-endian unsigned 32-bit ids as numbers of another type; ValueError if one doesn't fit."""
    numbers = np.frombuffer(ids, "<u4")
    if numbers.max(initial=0) > np.iinfo(id_type).max:
        raise ValueError(f"the vocabulary has ids that don't fit {id_type}")
    return numbers.astype(id_type).tobytes()


class Lengths:
    """Counts of the lengths still to pack, with the searches that the reduction asks for."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.count = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.count[length] = n

    def largest(self, most: int, without: tuple[int, ...] = ()) -> int:
        """The largest length up to ``most`` that is left beside the lengths in ``without`` (0: none)."""
        for length in np.flatnonzero(self.count[: max(most, 0) + 1])[::-1]:
            if self.count[length] > without.count(length):
                return int(length)
        return 0

    def smallest_sum(self, items: int, without: tuple[int, ...]) -> float:
        """The least total of ``items`` pieces beside those in ``without`` (infinite: too few left)."""
        total = 0
        for length in np.flatnonzero(self.count):
            take = min(items, int(self.count[length]) - without.count(length))
            total, items = total + take * int(length), items - take
            if not items:
                return total
        return float("inf")


def dominating_set(left: Lengths, first: int, capacity: int) -> tuple[int, ...] | None:
    """A sequence holding ``first`` that no other sequence with it can beat, or None if not proven.

    Alternatives are beaten if their pieces can be swapped for those of the set, one or several for
    each at least as long. One partner suffices if it fills the sequence or no two others fit; two
    suffice if no three fit and no pair has a smaller piece longer than theirs.
    """
    room = capacity - first
    partner = left.largest(room, (first,))
    if not partner:
        return (first,)
    if partner == room or left.smallest_sum(2, (first,)) > room:
        return first, partner
    if left.smallest_sum(3, (first,)) <= room:
        return None
    third = left.largest(room - partner, (first, partner))
    longer = (third + 1 + np.flatnonzero(left.count[third + 1 : room + 1])[:3]).tolist()
    pair = [n for n in longer for _ in range(min(2, int(left.count[n]) - (n == first)))][:2]
    return (first, partner, third) if third and (len(pair) < 2 or sum(pair) > room) else None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for pieces given as counts by length: (how many sequences, lengths in each)."""
    left, plan = Lengths(counts, capacity), []
    for first in sorted(counts, reverse=True):
        while left.count[first] and (chosen := dominating_set(left, first, capacity)):
            used = Counter(chosen)
            times = min(int(left.count[length]) // n for length, n in used.items())
            for length, n in used.items():
                left.count[length] -= n * times
            plan.append((times, chosen))
    # Best fit, the longest first; open sequences with equal room and content are handled together.
    open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in np.flatnonzero(left.count)[::-1].tolist():
        n = int(left.count[length])
        for room in sorted(r for r in open_by_room if r >= length):
            # Best fit stays with a sequence while another piece of this length fits.
            while n and open_by_room[room]:
                times, content = open_by_room[room].pop()
                each = min(room // length, n)
                filled = min(times, n // each)
                if times > filled:
                    open_by_room[room].append((times - filled, content))
                open_by_room[room - each * length].append((filled, content + (length,) * each))
                n -= filled * each
            if not n:
                break
        if n:
            each = min(capacity // length, n)
            open_by_room[capacity - each * length].append((n // each, (length,) * each))
            if n % each:
                open_by_room[capacity - n % each * length].append((1, (length,) * (n % each)))
    return plan + [entry for entries in open_by_room.values() for entry in entries]


class Places:
    """Where the plan puts the n-th piece of a length: ranges of n, each a run of sequences."""

    def __init__(self, plan: list[tuple[int, tuple[int, ...]]]):
        ranges, used, sequence = [], Counter(), 0
        for times, lengths in plan:
            offset = 0
            for length in lengths:
                ranges.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            sequence += times
        self.ranges = np.array(sorted(ranges), np.int64).reshape(-1, 4)
        self.keys = self.ranges[:, 0] << 48 | self.ranges[:, 1]

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        found = self.ranges[np.searchsorted(self.keys, length << 48 | number, side="right") - 1]
        return found[:, 2] + number - found[:, 1], found[:, 3]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece: the columns of ``pieces`` with sequence_id and offset.

    ``pieces`` is a stored table from ``cut_pieces``. An empty table gives no rows.
    """
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # At most ``capacity`` rows come to the driver, whatever the number of documents.
    plan = plan_packing(dict(counts.groupBy("length").agg(F.sum("n")).collect()), capacity)
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan))

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sequence, offset = places.value.find(np.array(length), np.array(number))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    if counts.count() <= SENT_COUNTS:
        starts = F.broadcast(starts)  # else the pieces, which may carry their ids, are shuffled
    found = F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("number") + F.col("earlier"))
    return (
        pieces.join(starts, ["length", "part"])
        .withColumn("place", found)
        .select(*(c for c in pieces.columns if c not in ("part", "number")), "place.*")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS, id_type: str | None = None
) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start (the document's tokens before it), length, ids_crc32,
    sequence_id and offset, and with ``id_type`` the piece's ids. A null or empty text is the end id
    alone; repeated rows are packed each.
    """
    return pack(stored(cut_pieces(docs, tokenizer_path, end_id, capacity, id_type), "pieces"), capacity)
