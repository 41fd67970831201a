"""Packing in random groups: nothing is lost, nothing is padded, and few documents are cut."""

import random
from collections import defaultdict

import numpy as np
import pytest

from skyreel.llm import grouped_packing
from skyreel.llm.encoding import tokenizer_file

BYTE_FILE = tokenizer_file("byte_bpe_50k.json")


def whole_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTE_FILE)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_tournament_tree_finds_the_first_sequence_with_room(seed):
    dice = random.Random(seed)
    lengths = sorted((dice.randint(1, 100) for _ in range(dice.randint(1, 200))), reverse=True)
    plain = []
    for piece, length in enumerate(lengths):
        fitting = [s for s in plain if sum(lengths[p] for p in s) + length <= 100]
        (fitting[0] if fitting else plain.append([]) or plain[-1]).append(piece)
    assert grouped_packing.first_fit_decreasing(lengths, 100) == plain


@pytest.mark.parametrize("lengths", [[], [64], [1], [60, 60, 60], [63] * 50, list(range(63, 0, -1))])
def test_group_fills_every_sequence(lengths):
    places, parts = defaultdict(list), defaultdict(list)
    for piece, start, length, sequence, offset in grouped_packing.pack_group(lengths, 64):
        places[sequence].append((offset, length))
        parts[piece].append((start, length))
    for spans, total in [(places[s], None) for s in places] + [(parts[p], n) for p, n in enumerate(lengths)]:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
        assert end == total if total else end == 64 or end & (end - 1) == 0


def test_packed_ids_are_those_of_the_documents(spark):
    dice = random.Random(5)
    texts = [" ".join(f"w{dice.randrange(300)}" for _ in range(dice.randint(1, 90))) for _ in range(400)]
    texts += [None, "", "x" * 3000, texts[0], texts[0]]
    # Repeated ids, null ids, and columns with the names that the packing uses.
    rows = [(i % 390 if i % 50 else None, text, -1, -1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, start int")
    found = grouped_packing.pack_documents(docs, BYTE_FILE, 0, capacity=128, group_tokens=20_000).collect()
    sequences = defaultdict(list)
    for row in found:
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        end = 0
        for row in sorted(pieces, key=lambda r: r["offset"]):
            assert row["offset"] == end
            end += len(row["ids"]) // 4
        assert end == 128 or end & (end - 1) == 0
    by_doc, expected = defaultdict(list), defaultdict(list)
    for row in found:
        by_doc[row["doc_id"]].append((row["start"], np.frombuffer(row["ids"], "<u4").tolist(), row["doc_tokens"]))
    for (doc_id, *_), ids in zip(rows, whole_ids(texts)):
        expected[doc_id].append(ids + [0])
    for doc_id, documents in expected.items():
        assert sorted(t for _, ids, _ in by_doc[doc_id] for t in ids) == sorted(t for ids in documents for t in ids)
        if len(documents) == 1:
            pieces = sorted(by_doc[doc_id])
            assert [t for _, ids, _ in pieces for t in ids] == documents[0]
            assert [start for start, _, _ in pieces] == np.cumsum([0] + [len(ids) for _, ids, _ in pieces])[:-1].tolist()
            assert {n for _, _, n in pieces} == {len(documents[0])}
    least = sum(-(-(len(ids) + 1) // 128) for ids in whole_ids(texts))
    assert len(found) < 1.1 * least, "most documents stay whole"


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert grouped_packing.pack_documents(docs, BYTE_FILE, 0).collect() == []
