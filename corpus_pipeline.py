"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreel.llm import near_copies, packing, quality_rules, record_files, repeated_passages, source_mix
from skyreel.llm.encoding import tokenizer_file
from skyreel.llm.jobs import WORD_END_ID, WORD_TOKENIZER
from skyreel.sources.tables import new_work_dir, read_table, stored

# The tokenizer's ids stay below 65536.
ID_TYPE = "<u2"


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return quality_rules.apply_policy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = repeated_passages.without_repeated_passages(docs)
    left = cut.where((F.size("removed") == 0) | F.col("text").rlike(source_mix.WORD))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return left.select(*(changed[c].alias(c) if c in changed else F.col(f"doc.`{c}`") for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources have their target shares."""
    return source_mix.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences and write those as record files.

    Returns the place of every piece, and the folder of the files as ``records``.
    """
    pieces = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), WORD_END_ID, id_type=ID_TYPE)
    folder = new_work_dir(spark, "training-sequences")
    record_files.write_sequences(pieces, folder, ID_TYPE)
    return pieces.drop("ids").withColumn("records", F.lit(folder))


STAGES = [
    ("quality rules", keep_prose),
    ("near-copy removal", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``; each is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
