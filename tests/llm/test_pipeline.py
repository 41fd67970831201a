"""The stages from raw documents to training sequences, on made-up documents."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from skyreel.llm import packing, quality_rules, record_files
from skyreel.llm.encoding import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, failures string"


def invented_documents():
    """Prose of made-up words, with a near copy, exact copies, junk, and a passage that two documents share."""
    dice = random.Random(8)
    word = lambda: "".join(dice.choice("abcdefghijklmnop") for _ in range(dice.randint(3, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    texts = [prose(dice.randint(150, 900)) for _ in range(60)]
    passage = prose(80)
    texts[1] = texts[0]
    texts[3], texts[4] = f"{prose(200)} {passage} {prose(200)}", f"{prose(200)} {passage} {prose(200)}"
    texts[5], texts[6], texts[7], texts[8] = "too short", None, "", "spam spam spam " * 100
    return [(i, text, "en", ["a", "b", None][i % 3], len(text or ""), "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def stages(spark):
    docs, results = spark.createDataFrame(invented_documents(), SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
    return results


def test_each_stage_does_its_work_and_keeps_clean_documents(stages):
    texts = {r[0]: r[1] for r in invented_documents()}
    after = {name: {r["doc_id"]: r["text"] for r in df.collect()} for name, df in stages.items() if name != "packing"}
    clean = set(texts) - {5, 6, 7, 8}
    assert set(after["quality rules"]) == clean
    assert set(after["near-copy removal"]) == clean - {1}
    cut = after["repeated passages"]
    assert set(cut) == clean - {1}
    assert {i for i in cut if cut[i] != texts[i]} == {4} and len(cut[4].split()) < 430
    mixed = Counter(r["doc_id"] for r in stages["source mixing"].collect())
    assert set(mixed) <= set(cut) and max(mixed.values()) == 2
    for name, df in stages.items():
        if name != "packing":
            assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_places_dont_depend_on_how_counts_reach_the_pieces(spark, monkeypatch):
    docs = spark.createDataFrame(invented_documents(), SCHEMA)
    pieces = corpus_pipeline.stored(packing.cut_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, 700), "pieces")
    sent = packing.pack(pieces, 700).collect()
    monkeypatch.setattr(packing, "SENT_COUNTS", 0)
    assert sorted(packing.pack(pieces, 700).collect()) == sorted(sent) != []


def test_record_files_hold_the_ids_of_all_mixed_documents(spark, stages):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(corpus_pipeline.WORD_TOKENIZER))
    pieces = stages["packing"].collect()
    folder = pieces[0]["records"]
    records = record_files.read_records(record_files.read_index(spark, folder), folder).collect()
    sequences = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in records}
    assert sum(map(len, sequences.values())) == sum(p["length"] for p in pieces)
    assert max(map(len, sequences.values())) <= 4096
    found, want = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["start"] == 0, "no document exceeds a sequence"
        found[p["doc_id"]].append(sequences[p["sequence_id"]][p["offset"] : p["offset"] + p["length"]])
    for row in stages["source mixing"].collect():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        want[row["doc_id"]].append(ids + [corpus_pipeline.WORD_END_ID])
    assert found == want


def test_all_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.count() == 0


def test_second_policy_reads_the_stored_ledger(spark, tmp_path):
    docs = spark.createDataFrame(invented_documents(), SCHEMA)
    quality_rules.audit(docs, str(tmp_path / "quality")).collect()
    ledger = spark.read.parquet(str(tmp_path / "quality/ledger"))
    assert "text" not in ledger.columns
    strict = quality_rules.Policy(9, ("too_few_words",))
    kept = {r["doc_id"] for r in quality_rules.verdicts(ledger, strict).where("kept").collect()}
    assert kept == set(range(60)) - {5, 6, 7}
    effects = spark.read.parquet(str(tmp_path / "quality/ablations"))
    assert {r["policy"] for r in effects.collect()} == {quality_rules.PROSE.version}
    assert {r["rule"]: r["failed_alone"] for r in effects.collect()}["too_few_words"] == 3
