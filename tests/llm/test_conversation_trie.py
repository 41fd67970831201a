"""The prefix trie against one built turn by turn in dictionaries."""

import hashlib
import random

import pytest

from skyreel.llm import conversation_trie as trie
from skyreel.sources.tables import stored

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, path string, node int"
FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")


def plain_trie(conversations):
    """(fields, ids of the conversations that end there) of every node, from members of all prefixes."""
    members = {}
    for conv_id, turns in conversations:
        turns = tuple(((t or ("", ""))[0] or "", (t or ("", ""))[1] or "") for t in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns)))
    saved = {p: (len(m) - 1) * len(p[-1][1]) if p else 0 for p, m in members.items()}
    rows = []
    for path, of_path in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        parent = min(c for c, _ in members[path[:-1]]) if path else None
        rows.append(
            (min(c for c, _ in of_path), len(path), parent, len(of_path), len(children), len(leaves))
            + (sum(saved[p] for p in below), sorted(c for c, n in of_path if n == len(path)))
        )
    return rows


def invented_conversations(seed):
    """Made-up chats over few different turns, so that many share their openings; some are very long."""
    dice = random.Random(seed)
    turns = [("user", "hi"), ("user", "h"), ("userh", "i"), ("assistant", "Ünï 🙂"), (None, "x"), ("user", None), None]
    chats = [[dice.choice(turns[: dice.randint(1, 7)]) for _ in range(dice.randint(0, 6))] for _ in range(60)]
    long = [turns[i % 3] for i in range(40)]
    chats += [long, long, long[:30] + [turns[3]], [], None]
    return list(zip(dice.sample(range(-50, 500), len(chats)), chats))


@pytest.mark.parametrize("most", [2, 10, 500])
def test_every_node_equals_the_plain_trie(spark, monkeypatch, most):
    monkeypatch.setattr(trie, "TASK_CONVERSATIONS", most)
    monkeypatch.setattr(trie, "LIST_PART", 16)
    chats = invented_conversations(most)
    rows = [(c, turns, "clash", 1) for c, turns in [*chats, (None, [("user", "hi")])]]
    paths = stored(trie.conversation_paths(spark.createDataFrame(rows, SCHEMA)), "paths")
    got = trie.conversation_trie(paths).join(trie.ended_lists(paths), "node", "left").collect()
    assert len({r["node"] for r in got}) == len(got)
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else None
    want = [(*row[:-1], digest(row[-1])) for row in plain_trie(chats)]
    assert sorted((tuple(r[f] for f in (*FIELDS, "ends_sha256")) for r in got), key=repr) == sorted(want, key=repr)


def test_no_conversations_have_no_trie(spark):
    paths = stored(trie.conversation_paths(spark.createDataFrame([], SCHEMA)), "paths")
    assert trie.conversation_trie(paths).collect() == []
    assert trie.ended_lists(paths).collect() == []
