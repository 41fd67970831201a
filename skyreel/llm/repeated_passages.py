"""Removing passages that repeat across documents, by hashing windows of words.

Windows of ten words are hashed where lines start or end and at places that the words themselves
choose, best at the ends of sentences, so two copies of a passage have the same windows wherever
they stand. Of all windows with one hash the earliest stays, by doc_id and then by place. Later ones
are removed where they overlap to a passage, so a sentence that many documents happen to share
stays in its place, and so does text whose lines are common but not their order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreel.llm.encoding import slices
from skyreel.sources.tables import stored

# Overlapping repeated windows are removed from this many words on. A passage of 50 words amid other text
# has so many in them: the first starts at most REACH words after it, the last ends under REACH before its end.
PASSAGE_WORDS = 35
WINDOW_WORDS = 10
# Of so many windows in a row, at least one is chosen.
REACH = 8
WINDOW_SCHEMA = "doc_id long, text_hash long, word int, digest long"
WORD = re.compile(r"\S+")
# Odd factors, one for each place in a window.
FACTORS = np.random.default_rng(10).integers(1 << 62, size=WINDOW_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
NO_WINDOW = np.uint64((1 << 64) - 1)


class WordHashes(dict):
    """Hashes of words, each computed once, and forgotten when there are too many.

    They have 64 bits; the lowest tells whether the word ends a sentence.
    """

    def __init__(self) -> None:
        from xxhash import xxh3_64_intdigest

        self.digest = xxh3_64_intdigest

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 18:
            self.clear()
        self[word] = number = self.digest(word.encode("utf-8", "surrogatepass")) & ~1 | (word[-1] in ".!?")
        return number


def chosen_windows(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """First words and digests of the windows that stand for a text; none if it has under ten words.

    Among any ``REACH`` windows in a row one is chosen: the least digest, first of all of those that
    start or end with a sentence. So are the windows at the starts and ends of lines.
    """
    words, lines = [], [0]
    for line in text.lower().split("\n"):
        words += line.split()
        lines.append(len(words))
    windows = len(words) - WINDOW_WORDS + 1
    if windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    numbers = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    digests = np.zeros(windows, np.uint64)
    for place, factor in enumerate(FACTORS):
        digests += numbers[place : place + windows] * factor
    digests ^= digests >> np.uint64(32)
    digests *= FACTORS[0]
    digests ^= digests >> np.uint64(29)
    ends = (numbers & np.uint64(1)).astype(bool)
    at_sentence = ends[WINDOW_WORDS - 1 :].copy()
    at_sentence[1:] |= ends[: windows - 1]
    # Padded, so that rows of windows that reach over the text's ends choose one too.
    least = np.pad(digests >> np.uint64(1) | ~at_sentence * np.uint64(1 << 63), REACH - 1, constant_values=NO_WINDOW)
    at = np.arange(1 - REACH, windows + REACH - 1)
    step = 1
    while step < REACH:
        later = least[step:] <= least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        step *= 2
    edges = np.array(lines)
    at = np.concatenate((at, edges, edges - WINDOW_WORDS))
    chosen = np.zeros(windows, bool)
    chosen[at[(at >= 0) & (at < windows)]] = True
    first = np.flatnonzero(chosen)
    return first, digests[first]


def hashed_windows(docs: DataFrame) -> DataFrame:
    """The chosen windows of every whole text: doc_id, text_hash, word (the window's first), digest.

    Windows that differ only in letter case or in white space have the same digest. Digests have 64
    bits: chance collisions are far too few to form a passage.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            done = 0
            for part in slices(batch.column(2).to_pylist()):
                found = [chosen_windows(text or "", hashes) for text in part]
                owners = np.repeat(np.arange(len(part)), [len(first) for first, _ in found])
                own = batch.slice(done, len(part))
                done += len(part)
                of_rows = [column.take(pa.array(owners)) for column in own.columns[:2]]
                first, digests = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [*of_rows, pa.array(first.astype(np.int32)), pa.array(digests.view(np.int64))],
                    ["doc_id", "text_hash", "word", "digest"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(hashed, WINDOW_SCHEMA)


def repeated_windows(windows: DataFrame, least_words: int) -> DataFrame:
    """The windows that repeat an earlier one, gathered by document: doc_id, text_hash, repeated.

    Within one document only those at least ``least_words`` after the first count: a whole passage must
    fit between them. Most digests occur once and are dropped by their counts. The others are
    reduced to their earliest window, so one shared by a third of all documents is never gathered in
    one place. Both tables are stored, which leaves Spark free to split the windows of a frequent
    digest when they are joined to them.
    """
    counts = windows.groupBy("digest").count().where("count > 1").select("digest")
    shared = stored(windows.join(stored(counts, "shared-digests"), "digest"), "shared-windows")
    place = F.struct("doc_id", "text_hash", "word")
    earliest = stored(shared.groupBy("digest").agg(F.min(place).alias("earliest")), "earliest")
    same_doc = F.col("doc_id").eqNullSafe(F.col("earliest.doc_id")) & (F.col("text_hash") == F.col("earliest.text_hash"))
    return (
        shared.join(earliest, "digest")
        .where(~same_doc | (F.col("word") - F.col("earliest.word") >= least_words))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("word").alias("repeated"))
    )


def cut_passages(text: str, repeated: Sequence[int], least_words: int) -> tuple[str, list[dict[str, int]]]:
    """``text`` without its repeated passages, and where they stood in it.

    ``repeated`` has the first words of repeated windows. A passage is a run of overlapping ones with
    ``least_words`` words; the white space after it goes too.
    """
    runs: list[list[int]] = []
    for first in sorted(repeated):
        if runs and first < runs[-1][1]:
            runs[-1][1] = first + WINDOW_WORDS
        else:
            runs.append([first, first + WINDOW_WORDS])
    runs = [run for run in runs if run[1] - run[0] >= least_words]
    if not runs:
        return text, []
    starts = [*(word.start() for word in WORD.finditer(text)), len(text)]
    removed = [{"start": starts[first], "end": starts[end]} for first, end in runs]
    ends = [0, *(place for span in removed for place in span.values()), len(text)]
    return "".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])), removed


def without_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, its ``text`` without repeats, and what was ``removed``.

    ``removed`` lists the passages' character offsets in the original text. Documents that share a
    doc_id and a text are one document. A null text stays null; null ids rank before all others.
    """

    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = (
            {"text": text.as_py(), "removed": []}
            if not windows.is_valid
            else dict(zip(("text", "removed"), cut_passages(text.as_py(), windows.as_py(), least_words)))
            for text, windows in zip(texts, repeated)
        )
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(span))]))

    repeats = repeated_windows(stored(hashed_windows(docs), "windows"), least_words)
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
    same = F.col("doc.doc_id").eqNullSafe(repeats["doc_id"]) & (rows["text_hash"] == repeats["text_hash"])
    cut_text = F.arrow_udf(cut, "text string, removed array<struct<start: bigint, end: bigint>>")
    return (
        rows.join(repeats, same, "left")
        .select("doc", cut_text("doc.text", "repeated").alias("cut"))
        .select("doc", "cut.text", "cut.removed")
    )
