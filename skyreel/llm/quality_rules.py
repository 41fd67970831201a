"""Quality rules as a ledger: every rule is evaluated once, policies then read stored failure bits.

The ledger keeps each document's measurements and one bit per failed rule. A policy is a versioned
set of rules; applying another one, or asking what a rule costs, never reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# A rule's place in this list is its bit in the ledger: add new rules at the end, never reorder.
# Each says when a document fails, in terms of the measurements.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 14 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("too_many_words", "n_words > 1000000"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version that names the decision."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in self.rules)

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(F.lit(self.mask)) == 0


# The least that any policy asks for.
BASE = Policy(1, ("too_few_words", "repeated_words"))
PROSE = Policy(2, (*BASE.rules, "short_words", "long_words", "symbols", "repeated_lines"))


def measure(text: str | None) -> tuple[int, ...]:
    """A text's values for MEASURES; words are runs of characters other than ASCII white space.

    n_dup_lines counts lines with a word that equal an earlier line, n_repeat_words the words in
    any three-word window that occurs at least twice. A null text measures as an empty one.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    first_seen: dict[tuple, int] = {}
    repeated = bytearray(len(words))
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        first = first_seen.setdefault(window, i)
        if first != i:
            repeated[first : first + 3] = repeated[i : i + 3] = b"\1\1\1"
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        sum(repeated),
        len(lines),
    )


def measures(texts: pa.Array) -> pa.Array:
    columns = list(zip(*(measure(t.as_py()) for t in texts))) or [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def with_ledger(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its measurements and the bitmask ``failures``."""
    measured = F.arrow_udf(measures, ", ".join(f"{m} long" for m in MEASURES))
    bits = " | ".join(f"if({fails}, {1 << bit}L, 0L)" for bit, (_, fails) in enumerate(RULES))
    return (
        docs.select(F.struct("*").alias("doc"), measured("text").alias("m"))
        .select("doc", "m.*")
        .withColumn("failures", F.expr(bits))
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The ledger of ``docs`` (doc_id, text): doc_id, the measurements and ``failures``.

    One row per row of ``docs``, repeated and null ones included; other columns play no part.
    """
    return with_ledger(docs.select("doc_id", "text")).select("doc.doc_id", *MEASURES, "failures")


def apply_policy(docs: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """The rows of ``docs`` that a policy keeps, with all their columns, in one pass over the texts."""
    return with_ledger(docs).where(policy.keeps(F.col("failures"))).select("doc.*")


def audit(docs: DataFrame, folder: str, policy: Policy = PROSE) -> DataFrame:
    """Store the ledger of ``docs`` under ``folder`` and judge every document by a policy from it.

    Returns the ledger with ``kept``, ``base_failed`` and the policy's version as ``policy``. What each of
    its rules does is stored beside the ledger (see :func:`ablations`).
    """
    rule_ledger(docs).write.parquet(f"{folder}/ledger")
    ledger = docs.sparkSession.read.parquet(f"{folder}/ledger")
    ablations(ledger, policy).write.parquet(f"{folder}/ablations/policy={policy.version}")
    return verdicts(ledger, policy)


def verdicts(ledger: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """The ledger with a policy's verdict on each document, without reading a text."""
    failures = F.col("failures")
    return ledger.withColumns(
        {"base_failed": ~BASE.keeps(failures), "kept": policy.keeps(failures), "policy": F.lit(policy.version)}
    )


def ablations(ledger: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """What each rule of a policy does: rule, failed, failed_alone.

    failed_alone counts the documents that would come back without the rule. The ledger is first
    summed by failure bits, of which there are few, so its rows are read once for all rules.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failed_rules")).agg(
        F.count("*").alias("n")
    )
    names = [name for name, _ in RULES]
    rules = F.array(
        *(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in policy.rules)
    )
    bit, failed = F.col("r.bit"), F.col("failed_rules")
    return (
        patterns.withColumn("r", F.explode(rules))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(bit) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(failed == bit, F.col("n")).otherwise(0)).alias("failed_alone"),
        )
    )
