"""How far the sources of a language differ in the words they use.

Every source of a language has a smoothed share for each of the language's terms, and two sources
differ by the sum of the differences of their shares. Most terms are absent from most sources, so
sources aren't compared term by term. The terms are dealt into blocks, each with an index from term
to the sources that have it. One source after another walks through its own terms there and adds,
in one array over all other sources, what both have in common; pairs of postings are never written
out. What absent terms contribute follows from each source's share of an absent term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyreel.sources.tables import stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# Added to every count before shares are taken, and the parts that a share is counted in.
SMOOTHING = 5
PARTS = 1_000_000_000
# Distinct terms of sources that one task counts before it passes the counts on.
MOST_COUNTERS = 500_000
# Postings in one block of the index.
BLOCK_POSTINGS = 50_000

# Terms are ASCII letters, in lower case, and everything beyond ASCII; other bytes separate them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
COUNTED = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]
)
DIFFERENCES = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term in each source of a language: lang, source, term, n, docs.

    Each task adds up its own documents first. Null texts, languages and sources count as empty. Every
    source also has a row with the empty term, so that those without terms are known.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                n, docs_with = found[lang.as_py(), source.as_py()]
                before, own = len(n), terms(text.as_py())
                n.update(own)
                docs_with.update(set(own))
                size += len(n) - before
                if size > MOST_COUNTERS:
                    yield from counted(found)
                    found.clear()
                    size = 0
        yield from counted(found)

    columns = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    return docs.select(*columns, "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def counted(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """One batch of counts for each source."""
    for (lang, source), (n, docs_with) in found.items():
        words = [b"", *n]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(words), pa.string()),
                pa.array([source] * len(words), pa.string()),
                pa.array(words, pa.binary()).cast(pa.string()),
                pa.array([0, *n.values()], pa.int64()),
                pa.array([0, *map(docs_with.__getitem__, n)], pa.int64()),
            ],
            schema=COUNTED,
        )


def share(n: Column, all_terms: Column, kept: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in parts, rounded down, plus one."""
    exact = [c.cast("decimal(26,0)") for c in (n + SMOOTHING, all_terms + SMOOTHING * kept)]
    return F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * exact[0], exact[1]) + 1


def shares(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The kept terms' shares in every source that has them, and every source's share of an absent term.

    A language keeps the terms that at least ``least_documents`` of its documents have. The first table
    has lang, source, term, p and lang_p, the share in the whole language; the second lang, source and
    absent (null if the language keeps no term). Both are stored.
    """
    counts = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One row for each source that has the term.
    of_term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"lang_n": F.sum("n").over(of_term), "lang_docs": F.sum("docs").over(of_term)})
    counts = counts.where((F.col("term") == "") | (F.col("lang_docs") >= least_documents))
    counts = stored(counts.drop("docs", "lang_docs"), "term-counts")
    postings = counts.where("term != ''")
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("all_terms"))
    in_lang = postings.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_terms"))
    sources = stored(sources.join(langs, "lang", "left"), "term-sources")
    of_source, of_lang = share(F.col("n"), F.col("all_terms"), F.col("kept")), share(
        F.col("lang_n"), F.col("lang_terms"), F.col("kept")
    )
    found = postings.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", of_source.alias("p"), of_lang.alias("lang_p")
    )
    absent = F.when(F.col("kept") > 0, share(F.lit(0), F.col("all_terms"), F.col("kept")))
    return stored(found, "term-shares"), sources.select("lang", "source", absent.alias("absent"))


def block_differences(source: np.ndarray, term: np.ndarray, p: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """Sums of the differences between all sources' shares over one block of terms, as a matrix.

    Postings are given by source number, term number and share; ``absent`` has each source's share of
    an absent term and ascends. As |a - b| = a + b - 2 min(a, b), only the smaller shares must be added
    up. Of two sources the first has the lower share of absent terms, so the sum over all terms is
    that of its own share, limited to the other's absent one, and corrected where both have the term.
    """
    n_terms, everyone = len(np.unique(term)), np.arange(len(absent))
    by_term = np.argsort(term, kind="stable")
    peers, peer_p = source[by_term], p[by_term]
    bounds = np.searchsorted(term[by_term], [term, term + 1])
    totals, smaller = np.zeros(len(absent), np.int64), np.zeros((len(absent), len(absent)), np.int64)
    by_source = np.split(np.argsort(source, kind="stable"), np.cumsum(np.bincount(source, minlength=len(absent)))[:-1])
    for row, own in enumerate(by_source):
        own_p, base = np.sort(p[own]), absent[row]
        sums, below = np.concatenate(([0], np.cumsum(own_p))), np.searchsorted(own_p, absent)
        totals[row] = sums[-1] + (n_terms - len(own)) * base
        smaller[row] = sums[below] + (len(own) - below) * absent + (n_terms - len(own)) * base
        # The postings of all its terms, one after another.
        first, sizes = bounds[0, own], bounds[1, own] - bounds[0, own]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        mine, peer = np.repeat(p[own], sizes), peers[at]
        np.add.at(smaller[row], peer, np.minimum(mine, peer_p[at]) - np.minimum(mine, absent[peer]))
    later = everyone[:, None] < everyone
    smaller = np.where(later, smaller, smaller.T)
    return totals[:, None] + totals - 2 * smaller


def differences_of_block(key: tuple, rows: pa.Table) -> pa.Table:
    """Differences within one block: lang, source, item (the other source), value.

    Each source has one row without a term, which has its share of an absent one.
    """
    is_source = rows["term"].is_null().to_numpy()
    named = rows.filter(pa.array(is_source)).sort_by([("p", "ascending"), ("source", "ascending")])
    names = named["source"].to_pylist()
    number = {name: i for i, name in enumerate(names)}
    postings = rows.filter(pa.array(~is_source))
    source = np.array([number[name] for name in postings["source"].to_pylist()], np.int64)
    term = np.array(postings["term"].combine_chunks().dictionary_encode().indices, np.int64)
    values = block_differences(source, term, np.array(postings["p"], np.int64), np.array(named["p"], np.int64))
    row, peer = np.nonzero(~np.eye(len(names), dtype=bool))
    all_names = pa.array(names, pa.string())
    langs = pa.array([key[0].as_py()] * len(row), pa.string())
    return pa.table([langs, all_names.take(pa.array(row)), all_names.take(pa.array(peer)), values[row, peer]], schema=DIFFERENCES)


def source_differences(postings: DataFrame, sources: DataFrame) -> DataFrame:
    """The difference of every two sources of a language: lang, source, item, value.

    Takes the two tables of :func:`shares`. A language that keeps no term has differences of 0.
    """
    blocks = max(1, postings.count() // BLOCK_POSTINGS)
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    # Every block knows all sources of its language.
    everyone = sources.select(
        "lang",
        F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
        "source",
        F.lit(None).cast("string").alias("term"),
        F.coalesce("absent", F.lit(0)).alias("p"),
    )
    rows = postings.select("lang", block.alias("block"), "source", "term", "p").unionByName(everyone)
    parts = rows.groupBy("lang", "block").applyInArrow(
        differences_of_block, "lang string, source string, item string, value long"
    )
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence_audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms from the language.

    One row per finding: lang, source, part, item, value, rank. Part ``pair`` has all other sources of
    the language by the sum of the differences of their terms' shares, part ``term`` up to ``top_terms``
    terms that the source has more often than the language, by the difference. Shares are whole
    numbers of billionths. Null texts, languages and sources count as empty ones, repeated rows count
    each, a source alone in its language has no pairs, and an empty table gives no rows.
    """
    postings, sources = shares(docs, least_documents)
    more = F.col("p") - F.col("lang_p")
    frequent = postings.where(more > 0).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")
    )
    pairs = source_differences(postings, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = frequent.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(ranked)
