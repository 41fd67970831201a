"""Jobs over a folder of tables: each applies one operator to its whole table.

They add digests of what the operators return (checksums of ids, sizes), which let a reader compare
runs without moving the data itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreel.llm import (
    grouped_packing,
    length_histogram,
    near_copies,
    nearest_vectors,
    packing,
    quality_rules,
    record_files,
    repeated_passages,
    source_divergence,
    source_mix,
    url_verdicts,
    virtual_slots,
)
from skyreel.llm.encoding import tokenizer_file
from skyreel.sources.tables import new_work_dir, read_table, stored

BYTE_TOKENIZER, BYTE_END_ID = "byte_bpe_50k.json", 2
WORD_TOKENIZER, WORD_END_ID = "word_bpe_49k.json", 1
TEXT_END_ID = 0
SHARDS = 24


def context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps, for choosing one."""
    docs = read_table(spark, tables_dir, "documents")
    # Its few rows are read several times.
    histogram = stored(length_histogram.length_histogram(docs, tokenizer_file(BYTE_TOKENIZER)), "length-histogram")
    return length_histogram.context_totals(histogram)


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token record files, read them back and return each record's digest."""
    folder = new_work_dir(spark, "records")
    docs = read_table(spark, tables_dir, "documents")
    record_files.write_records(docs, folder, tokenizer_file(BYTE_TOKENIZER), BYTE_END_ID)
    records = record_files.read_records(record_files.read_index(spark, folder), folder)
    return records.select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to shards of near-equal bytes through a stored slot map."""
    folder = new_work_dir(spark, "slot-map")
    docs = read_table(spark, tables_dir, "documents")
    slot_map = virtual_slots.edit_slot_map(virtual_slots.slot_sizes(docs), SHARDS)
    virtual_slots.store_slot_map(slot_map, folder, version=1)
    placed = virtual_slots.place_records(docs, virtual_slots.read_slot_map(spark, folder))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict on every document."""
    return quality_rules.audit(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "quality"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to the sources' target weights takes."""
    mix = source_mix.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER), WORD_END_ID)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL."""
    return url_verdicts.judge_urls(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth embedding."""
    vectors = nearest_vectors.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest_vectors.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages that an earlier document has, and where those stood."""
    cut = repeated_passages.without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc.doc_id", "text", "removed")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copies.near_copies(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def unpadded_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 1024 tokens without padding."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = grouped_packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), TEXT_END_ID)
    return pieces.select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ, and the terms that set each of them apart."""
    return source_divergence.divergence_audit(read_table(spark, tables_dir, "documents"))
