"""Divergence of sources against shares that are compared term by term."""

import random
import re
from collections import Counter

from skyreel.llm import source_divergence

SCHEMA = "text string, lang string, source string, term string, p int"


def plain_audit(rows, least_documents, top_terms):
    texts = [
        (lang or "", source or "", re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        for text, lang, source, *_ in rows
    ]
    found = []
    for lang in {t[0] for t in texts}:
        documents = Counter(term for own, _, words in texts if own == lang for term in set(words))
        kept = [term for term, n in documents.items() if n >= least_documents]

        def shares(words):
            counts = Counter(words)
            total = sum(counts[t] for t in kept)
            return counts, {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        groups = {
            source: shares([w for l, s, words in texts if (l, s) == (lang, source) for w in words])
            for source in {s for l, s, _ in texts if l == lang}
        }
        _, q = shares([w for l, _, words in texts if l == lang for w in words])
        for source, (counts, p) in groups.items():
            pairs = [(-sum(abs(p[t] - other[t]) for t in kept), peer.encode()) for peer, (_, other) in groups.items() if peer != source]
            terms = [(q[t] - p[t], t.encode()) for t in kept if counts[t] and p[t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(found)


def invented_documents(seed):
    """Made-up documents; sources prefer different words, and some have no words or no name."""
    dice = random.Random(seed)
    words = [f"{a}{b}" for a in ("Über", "cat", "DOG", "é", "x") for b in "abcdefghij"] + ["it's", "a1b", " ", "--"]
    rows = []
    for _ in range(300):
        source = dice.choice(["s1", "s2", "s2", "s2", "S2", "é", "", None, "zz"])
        first = 7 * len(source or "")
        text = " ".join(words[(first + int(dice.expovariate(0.1))) % len(words)] for _ in range(dice.randint(0, 60)))
        rows.append((text, dice.choice(["en", "en", "de", None]), source, "clash", 0))
    rows += [(None, "en", "silent", "", 0), ("rare words only", "fr", "one", "", 0), ("...", "fr", "two", "", 0)]
    return rows + rows[:20]


def test_audit_equals_the_plain_comparison(spark, monkeypatch):
    rows = invented_documents(4)
    want = plain_audit(rows, least_documents=12, top_terms=7)
    assert {r[2] for r in want} == {"pair", "term"}
    docs = spark.createDataFrame(rows, SCHEMA)
    for postings, counters in ((50_000, 500_000), (20, 30)):
        monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", postings)
        monkeypatch.setattr(source_divergence, "MOST_COUNTERS", counters)
        got = source_divergence.divergence_audit(docs, least_documents=12, top_terms=7).collect()
        assert sorted(tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank")) for r in got) == want


def test_no_documents_have_no_sources(spark):
    assert source_divergence.divergence_audit(spark.createDataFrame([], SCHEMA)).collect() == []
