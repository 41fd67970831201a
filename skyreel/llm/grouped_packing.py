"""Packing documents into fixed-length training sequences in independent random groups.

Pieces of full length are sequences of their own. What is left of each document goes to a random
group, whose size doesn't depend on the corpus, and first-fit decreasing packs every group in one
task: a tournament tree over the sequences' free room finds the first one that a piece fits in.
Sequences that stay underfull are then dissolved, and their documents are cut to fill the gaps of
the others. What a group has left over goes to sequences whose lengths are powers of two, which need
no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreel.llm.encoding import encoder
from skyreel.sources.tables import stored

SEQUENCE_TOKENS = 1024
# Tokens that one group packs, about 16 MB of ids.
GROUP_TOKENS = 1 << 22
# Sequences are numbered within their task, from the task's number times this.
TASK_SEQUENCES = 1 << 36
# Bytes of ids in one batch of pieces.
BATCH_BYTES = 1 << 23

PIECE = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
    + [("length", pa.int64()), ("part", pa.int32()), ("number", pa.int64())]
)
PLACED = pa.schema([*list(PIECE)[:4], ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, length long, part int, number long"
PLACED_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class FreeRoom:
    """The free room of sequences in a tournament tree: every node holds the larger of its two."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Take ``length`` from the first sequence that has so much room, and return its number."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        found = node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return found


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """The pieces in each sequence, for pieces given by length, the longest first."""
    free, sequences = FreeRoom(len(lengths), capacity), []
    for piece, length in enumerate(lengths):
        found = free.take(length)
        if found == len(sequences):
            sequences.append([])
        sequences[found].append(piece)
    return sequences


def pack_group(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Places of pieces in sequences without padding: piece, start in it, length, sequence, offset.

    ``lengths`` descend and don't exceed ``capacity``. As many sequences as the tokens can fill keep
    their pieces whole; the pieces of the least filled ones are cut where a sequence gets full.
    """
    filled = sorted(
        ((sum(lengths[p] for p in pieces), pieces) for pieces in first_fit_decreasing(lengths, capacity)),
        key=lambda sequence: -sequence[0],
    )
    full, left = divmod(sum(lengths), capacity)
    for sequence, (_, pieces) in enumerate(filled[:full]):
        offset = 0
        for piece in pieces:
            yield piece, 0, lengths[piece], sequence, offset
            offset += lengths[piece]
    gaps = [(sequence, used, capacity) for sequence, (used, _) in enumerate(filled[:full]) if used < capacity]
    powers = [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    gaps += [(full + i, 0, power) for i, power in enumerate(powers)]
    loose = ((piece, lengths[piece]) for _, pieces in filled[full:] for piece in pieces)
    piece, length, start = 0, 0, 0
    for sequence, offset, end in gaps:
        while offset < end:
            if start == length:
                (piece, length), start = next(loose), 0
            taken = min(end - offset, length - start)
            yield piece, start, taken, sequence, offset
            start += taken
            offset += taken


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and ``end_id`` in pieces of ``capacity`` tokens; the last may be shorter.

    ``part`` and ``number`` name a piece by the task that made it and its place there.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), 0
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(t.as_py() for t in batch.column(1))):
                ids += end
                for at in range(0, len(ids), step):
                    own = ids[at : at + step]
                    rows.append((doc_id, at // 4, own, len(ids) // 4, len(own) // 4, part, number))
                    size += step
                    number += 1
                    if size >= BATCH_BYTES:
                        yield as_batch(rows, PIECE)
                        rows, size = [], 0
            yield as_batch(rows, PIECE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), ids (little-endian unsigned
    32-bit integers), doc_tokens (of the whole document with ``end_id``), sequence_id and offset.
    Every sequence is full or has a power of two of tokens. A null or empty text is the end id
    alone, repeated rows are packed each, very long texts are cut like all others, and an empty
    table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (group := list(batches)):
            return
        pieces = pa.Table.from_batches(group)
        lengths = pieces["length"].to_numpy()
        # In the same order on every run, whichever way the pieces arrived.
        order = np.lexsort((pieces["number"].to_numpy(), pieces["part"].to_numpy(), -lengths))
        doc_ids, starts, ids, doc_tokens = (pieces[name].to_pylist() for name in PIECE.names[:4])
        first_sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
        rows = []
        for place, start, length, sequence, offset in pack_group(lengths[order].tolist(), capacity):
            piece = order[place]
            own = ids[piece][4 * start : 4 * (start + length)]
            rows.append((doc_ids[piece], starts[piece] + start, own, doc_tokens[piece], first_sequence + sequence, offset))
            if len(rows) == BATCH_BYTES // (4 * capacity):
                yield as_batch(rows, PLACED)
                rows = []
        yield as_batch(rows, PLACED)

    pieces = stored(token_pieces(docs, tokenizer_path, end_id, capacity), "token-pieces")
    is_full = F.col("length") == capacity
    left = pieces.where(~is_full)
    tokens = left.agg(F.sum("length")).first()[0] or 0
    groups = left.repartition(max(1, round(tokens / group_tokens)), "part", "number")
    # Full pieces get the negative numbers.
    alone = (-1 - F.col("part") * F.lit(TASK_SEQUENCES) - F.col("number")).alias("sequence_id")
    whole = pieces.where(is_full).select(*PIECE.names[:4], alone, F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(groups.mapInArrow(pack, PLACED_SCHEMA))
