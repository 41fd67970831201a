"""How many documents and tokens any context limit keeps, from one exact histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreel.llm.encoding import encoder

# Lengths are summed in blocks of this many, so that no task has to order all of them.
BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Number of documents per encoded length: n_tokens, documents.

    Every whole text of column ``text`` is encoded. Null and empty texts have length 0, repeated
    rows count each time, and an empty table has an empty histogram.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            sizes = [len(ids) // 4 for ids in encode(t.as_py() for t in batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    encoded = docs.select("text").mapInArrow(lengths, "n_tokens long")
    return encoded.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For each length in a stored histogram, taken as a context limit, what it keeps and cuts.

    documents_within and tokens_within cover the documents that fit; documents_longer and
    tokens_longer are the suffix sums over those that don't; tokens_kept is the total when every
    document is cut at the limit; share_within is the limit's quantile among documents.
    """
    tokens = (F.col("n_tokens") * F.col("documents")).alias("tokens")
    blocks = F.floor(F.col("n_tokens") / BLOCK).alias("block")
    lengths = histogram.select("n_tokens", "documents", tokens, blocks)
    # One row for each block of lengths: their number depends on the longest text, not on the corpus.
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    block_sums = lengths.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later_blocks = block_sums.select(
        "block",
        F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = lambda name: F.coalesce(F.sum(name).over(longer), F.lit(0)) + F.col(f"later_{name}")
    return (
        lengths.join(later_blocks, "block")
        .withColumns({"documents_longer": suffix("documents"), "tokens_longer": suffix("tokens")})
        .select(
            "n_tokens",
            "documents",
            (F.col("all_documents") - F.col("documents_longer")).alias("documents_within"),
            (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_within"),
            "documents_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer")).alias(
                "tokens_kept"
            ),
            ((F.col("all_documents") - F.col("documents_longer")) / F.col("all_documents")).alias("share_within"),
        )
    )


def at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """What any context limits keep, also those that no document's length equals.

    One row per limit: context_limit, documents_within, tokens_kept (nulls in an empty histogram).
    """
    limit, length, n = F.col("context_limit"), F.col("n_tokens"), F.col("documents")
    return (
        histogram.withColumn("context_limit", F.explode(F.array(*(F.lit(int(x)) for x in limits))))
        .groupBy("context_limit")
        .agg(
            F.sum(F.when(length <= limit, n).otherwise(0)).alias("documents_within"),
            F.sum(F.least(length, limit) * n).alias("tokens_kept"),
        )
    )


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents don't exceed, as n_tokens."""
    return totals.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens"))
