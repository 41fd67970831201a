"""Every operator against a plain reference or an exact round trip, on small made-up rows."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyreel.llm import (
    length_histogram,
    near_copies,
    nearest_vectors,
    packing,
    quality_rules,
    record_files,
    repeated_passages,
    source_mix,
    url_verdicts,
    virtual_slots,
)
from skyreel.llm.encoding import WordEncoder, tokenizer_file

BYTE_FILE, WORD_FILE = (tokenizer_file(name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
# Made-up texts, some of them odd on purpose: white space of many kinds, text that spells a special
# token, letters with marks, emoji, and a very long word.
TEXTS = [
    "A plain sentence, with words.",
    "two  spaces\n\n  and \t tabs \n",
    " starts and ends with a space ",
    "<|endoftext|> is text here",
    "Ünïcode é 日本語 🙂 it's we'll",
    "",
    None,
    "x" * 5000,
    "A plain sentence, with words.",
]
DOC_SCHEMA = "doc_id long, text string, source string, shard int, copies int"


def documents(spark, texts=TEXTS):
    """Documents with columns whose names the operators use themselves, and a null id and source."""
    rows = [(i if i != 3 else None, t, None if i % 4 == 3 else f"s{i % 3}", -1, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def whole_ids(path, text):
    return whole_ids_of_all(path, [text])[0]


def whole_ids_of_all(path, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def invented_words(seed, n, vocabulary=400):
    dice = random.Random(seed)
    return [f"w{dice.randrange(vocabulary)}" for _ in range(n)]


@pytest.mark.parametrize("path", [BYTE_FILE, WORD_FILE])
def test_word_by_word_ids_equal_those_of_the_whole_text(path):
    encoder = WordEncoder(path, max_words=3)
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(TEXTS)]
        assert got == [whole_ids(path, t) for t in TEXTS]


@pytest.mark.parametrize("path", [BYTE_FILE, WORD_FILE])
def test_ids_of_odd_characters_in_any_order(path):
    # Made up for the test: characters that Python and tokenizers may class differently, side by side.
    odd = ["a", "Σ", "e\u0301", "\u0301", "İ", "½", "²", "3", "_", "!", "'s", "'RE"]
    odd += [" ", "  ", "\n", "\x1c", "\xa0", "ไทย", "\U00010107", "🙂"]
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(odd, 8)) for _ in range(3000)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(path).encode(texts)]
    assert got == whole_ids_of_all(path, texts)


def test_context_totals_match_plain_sums(spark):
    docs = documents(spark, TEXTS + [" ".join(invented_words(i, 40 * i)) for i in range(60)])
    histogram = length_histogram.length_histogram(docs, BYTE_FILE).cache()
    lengths = [len(whole_ids(BYTE_FILE, r["text"])) for r in docs.collect()]
    rows = length_histogram.context_totals(histogram).collect()
    assert {r["n_tokens"]: r["documents"] for r in rows} == Counter(lengths)
    assert max(lengths) > length_histogram.BLOCK, "lengths in several blocks"
    for r in rows:
        limit = r["n_tokens"]
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert (r["documents_within"], r["tokens_longer"]) == (
            sum(n <= limit for n in lengths),
            sum(n for n in lengths if n > limit),
        )
    at = {r["context_limit"]: r["tokens_kept"] for r in length_histogram.at_limits(histogram, [7, 1000]).collect()}
    assert at == {limit: sum(min(n, limit) for n in lengths) for limit in (7, 1000)}
    half = length_histogram.length_quantile(length_histogram.context_totals(histogram), 0.5).first()[0]
    assert half == sorted(lengths)[math.ceil(len(lengths) / 2) - 1]


def test_every_tenth_of_ten_lengths_is_one_of_them(spark):
    histogram = spark.createDataFrame([(n, 1) for n in range(1, 11)], "n_tokens long, documents long")
    totals = length_histogram.context_totals(histogram).cache()
    assert [length_histogram.length_quantile(totals, n / 10).first()[0] for n in range(1, 11)] == list(range(1, 11))


def test_records_come_back_exactly_and_damage_is_noticed(spark, tmp_path):
    folder = str(tmp_path / "records")
    docs = documents(spark)
    record_files.write_records(docs, folder, BYTE_FILE, end_id=2)
    index = record_files.read_index(spark, folder)
    got = {r["doc_id"]: r for r in record_files.read_records(index, folder).collect()}
    start = 0
    for row in sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"])):
        ids = whole_ids(BYTE_FILE, row["text"]) + [2]
        record = got[row["doc_id"]]
        assert (record["start"], np.frombuffer(record["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    one = record_files.read_records(index.where("doc_id = 4"), folder).collect()
    assert [r["doc_id"] for r in one] == [4]

    name = index.where("doc_id = 4").first()["file"]
    with open(os.path.join(folder, "records", name), "r+b") as file:  # damaged on purpose
        file.seek(index.where("doc_id = 4").first()["offset"] + 14)
        file.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged record"):
        record_files.read_records(index.where("doc_id = 4"), folder).collect()


def test_slots_balance_bytes_and_stay_when_shards_are_added(spark, tmp_path):
    docs = documents(spark, TEXTS + ["y" * (i % 97) for i in range(2000)])
    sizes = virtual_slots.slot_sizes(docs, slots=512).cache()
    folder = str(tmp_path / "map")
    virtual_slots.store_slot_map(virtual_slots.edit_slot_map(sizes, 5), folder, version=1)
    first = virtual_slots.read_slot_map(spark, folder)
    rows = virtual_slots.place_records(docs, first, slots=512).collect()
    assert len(rows) == docs.count()
    places, loads = defaultdict(list), Counter()
    for r in rows:
        places[r["shard"]].append(r["place"])
        loads[r["shard"]] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len(loads) == 5 and max(loads.values()) < 1.05 * min(loads.values())
    assert {r["text_crc32"] for r in rows if r["size"] == 8} == {0}

    virtual_slots.store_slot_map(virtual_slots.edit_slot_map(sizes, 6, first), folder, version=2)
    before = {r["virtual_slot"]: r["shard"] for r in first.collect()}
    after = {r["virtual_slot"]: r["shard"] for r in virtual_slots.read_slot_map(spark, folder).collect()}
    grown, moved = Counter(), 0
    for r in sizes.collect():
        grown[after[r["virtual_slot"]]] += r["bytes"]
        moved += r["bytes"] * (before[r["virtual_slot"]] != after[r["virtual_slot"]])
    # The new shard's even share is a sixth of all bytes.
    assert len(before) == len(after) == 512 and moved < 0.2 * sum(grown.values())
    assert len(grown) == 6 and max(grown.values()) < 1.1 * min(grown.values())


def test_quality_measures_by_hand():
    text = "a b c x a b c\nsame line\n \nsame line\n## end"
    got = dict(zip(quality_rules.MEASURES, quality_rules.measure(text)))
    # Windows "a b c" and, across the lines, none other repeat; two lines are the same.
    assert got["n_words"] == 13 and got["n_symbols"] == 2 and got["n_dup_lines"] == 1 and got["n_lines"] == 4
    assert got["n_repeat_words"] == 6 and got["word_chars"] == sum(map(len, text.split()))
    assert quality_rules.measure(None) == quality_rules.measure("") == (0,) * 6


def test_policies_and_ablations_read_the_ledger(spark):
    good = " ".join(f"word{i}" for i in range(80))
    marked = " ".join(f"word{i}#" for i in range(80))
    docs = documents(spark, [good, marked, "short", None, "## #", "again " * 90])
    kept = quality_rules.apply_policy(docs)
    assert kept.columns == docs.columns and [r["text"] for r in kept.collect()] == [good]
    effect = {r["rule"]: (r["failed"], r["failed_alone"]) for r in quality_rules.ablations(quality_rules.rule_ledger(docs)).collect()}
    assert effect["symbols"] == (2, 1) and effect["too_few_words"] == (3, 2) and effect["repeated_words"] == (1, 1)
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_targets_stop_at_twice_a_source(spark):
    sizes = spark.createDataFrame(
        [(1, "a", 100), (2, "b", 100), (3, "c", 1000), (4, None, 0)], "doc_id long, source string, size long"
    )
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # Weights 3, 1, 2, 3 share 1800 words: a and b are full at 200, c takes the rest.
    assert got == pytest.approx({"a": 200.0, "b": 200.0, "c": 1400.0, None: 0.0})


@pytest.mark.parametrize(("group_rows", "most_off"), [(6, 0.2), (64, 0.02)])
def test_mix_meets_targets_and_repeats(spark, monkeypatch, group_rows, most_off):
    # Groups of 6 need several levels; the few documents of the last one make up for less.
    monkeypatch.setattr(source_mix, "GROUP_ROWS", group_rows)
    dice = random.Random(5)
    texts = [" ".join(["w"] * int(dice.paretovariate(1.5) * 5)) for _ in range(900)] + TEXTS
    docs = documents(spark, texts)
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= most_off * t for s, t in target.items())
    assert sorted(rows, key=str) == sorted(source_mix.mix_sources(docs.repartition(7)).collect(), key=str)
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_pairs_keep_words_and_expected_copies():
    dice, mass = np.random.default_rng(1), np.array([5.0, 9.0, 2.0, 7.0, 4.0])
    total = np.zeros(5)
    for _ in range(4000):
        part = np.full(5, 0.3)
        left = source_mix.pivot(part, mass, dice)
        assert part @ mass == pytest.approx(0.3 * mass.sum())
        assert all(p in (0, 1) for i, p in enumerate(part) if i != left)
        total += part
    assert total / 4000 == pytest.approx(np.full(5, 0.3), abs=0.04)


@pytest.mark.parametrize("seed", range(8))
def test_packing_plans_hold_every_piece_once(seed):
    dice = random.Random(seed)
    lengths = [min(100, int(dice.paretovariate(0.8) * (3 + seed))) for _ in range(700)]
    plan = packing.plan_packing(dict(Counter(lengths)), 100)
    assert sum((Counter({n: times * c for n, c in Counter(own).items()}) for times, own in plan), Counter()) == Counter(lengths)
    assert all(sum(own) <= 100 and times > 0 for times, own in plan)
    assert sum(times for times, _ in plan) <= math.ceil(sum(lengths) / 100) * 1.02 + sum(n > 50 for n in lengths) * 0.2 + 1


def test_dominating_sets_never_cost_a_sequence():
    def fewest(lengths, capacity=12):
        lengths = sorted(lengths, reverse=True)
        best = len(lengths)

        def place(i, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(lengths):
                best = len(rooms)
                return
            for k in {r: k for k, r in enumerate(rooms) if r >= lengths[i]}.values():
                place(i + 1, [r - lengths[i] * (j == k) for j, r in enumerate(rooms)])
            place(i + 1, [*rooms, capacity - lengths[i]])

        place(0, [])
        return best

    dice = random.Random(3)
    proven = 0
    for _ in range(150):
        lengths = [dice.randint(1, 11) for _ in range(8)]
        chosen = packing.dominating_set(packing.Lengths(Counter(lengths), 12), max(lengths), 12)
        if chosen:
            proven += 1
            rest = list(lengths)
            for n in chosen:
                rest.remove(n)
            assert 1 + fewest(rest) == fewest(lengths), (lengths, chosen)
    assert proven > 50


def test_packed_pieces_are_whole_and_gapless(spark):
    docs = documents(spark, TEXTS + [" ".join(invented_words(i, 70)) for i in range(50)])
    rows = packing.pack_documents(docs, WORD_FILE, end_id=1, capacity=256).collect()
    ids = {r["doc_id"]: whole_ids(WORD_FILE, r["text"]) + [1] for r in docs.collect()}
    assert Counter(r["doc_id"] for r in rows) == Counter({d: math.ceil(len(x) / 256) for d, x in ids.items()})
    for r in rows:
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 256 * r["piece"] and r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(docs.limit(0), WORD_FILE, end_id=1).count() == 0


def test_host_names_split_at_known_words():
    counts = {"free": 50, "bets": 40, "now": 60, "re": 3}
    label = "freebetsnow"
    known = {(i, i + len(w)): n for w, n in counts.items() for i in range(len(label)) if label.startswith(w, i)}
    assert url_verdicts.most_likely_split(label, known, 153) == ["free", "bets", "now"]


def test_urls_by_rule_and_by_learned_words(spark):
    # Made-up URLs: gambling words stand in the blocked folder, gardening words in the allowed one.
    rows, bad, good = [], ["casino", "bets", "jackpot"], ["garden", "flowers", "seeds"]
    for i in range(120):
        words, folder = (bad, "de") if i % 2 else (good, "fr")
        host = "".join(random.Random(i).sample(words, 2))
        rows.append((i, f"https://{host}{i % 7}.example.com/{folder}/{i}", f"<p>{' '.join(words)} page</p>"))
    held_out = {1000: ("jackpotcasino", "block"), 1001: ("seedsgarden", "allow"), 1002: ("betsjackpot", "block"), 1003: ("flowersseeds", "allow")}
    rows += [(i, f"http://WWW.{host}.example.net/x?q#f", None) for i, (host, _) in held_out.items()]
    rows += [(2000, None, None), (2001, "no address", ""), (2002, "http://example.org/es/1", ""), (2003, "http://a.example.org/en/2", "")]
    rows += [rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_verdicts.judge_urls(pages).collect()
    assert len(got) == len(rows)
    of = {r["page_id"]: r for r in got}
    assert {i: of[i]["verdict"] for i in held_out} == {i: verdict for i, (_, verdict) in held_out.items()}
    assert (of[1000]["host"], of[1000]["path"], of[1000]["rule"]) == ("www.jackpotcasino.example.net", "/x", None)
    assert (of[2000]["host"], of[2001]["path"]) == ("", "") and of[1]["rule"] == "com/de/"
    assert (of[2002]["rule"], of[2003]["rule"]) == ("example.org/es/", "org/")
    assert url_verdicts.judge_urls(pages.limit(0)).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CANDIDATES", 100)
    monkeypatch.setattr(nearest_vectors, "QUERIES", 10)
    dice = np.random.default_rng(2)
    vectors = [(i, [float(np.float32(x)) for x in dice.normal(size=17) * 0.3]) for i in range(400)]
    vectors[7] = (7, vectors[20][1])  # equal vectors tie
    odd = [(900, None), (920, [None] * 17), (940, [float("nan")] * 17), (960, [float("inf")] * 17), (980, []), (None, vectors[0][1])]
    table = nearest_vectors.integer_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    got = defaultdict(list)
    for r in nearest_vectors.top_k(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(np.array(v) * 64) for i, v in vectors}
    for i in range(0, 400, 20):
        order = sorted((-int(whole[i] @ x), j) for j, x in whole.items() if j != i)[:5]
        assert got[i] == [(j, -score) for score, j in order]
    assert len(got) == 20


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [i + 1, 1]) for i in range(8)]
    table = spark.createDataFrame(rows + rows[:1] * 2 + rows[6:], "vec_id long, vector array<long>")
    got = nearest_vectors.top_k(table, table.where("vec_id = 0"), k=4).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 7), (2, 6), (3, 5), (4, 4)]


def test_bounds_are_never_below_the_product():
    x = np.random.default_rng(4).normal(size=(50, 64))
    exact = x @ x.T
    coarse, fine = (nearest_vectors.segment_features(x, n) @ nearest_vectors.segment_features(x, n).T for n in (4, 16))
    assert (coarse >= exact - 1e-9).all() and (fine >= exact - 1e-9).all() and fine.sum() < coarse.sum()


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "\n".join(" ".join(invented_words(s, 12)).capitalize() + "." for s in range(5))
    own = [" ".join(invented_words(100 + i, 30)) + "." for i in range(6)]
    texts = [own[0], f"{own[1]}\n{passage}\n{own[2]}", f"{own[3]} {passage.upper()}\n{own[4]}", None, "", f"Short.\n{own[5]}", "Short.\nSo it is."]
    docs = documents(spark, texts)
    rows = {r["doc"]["doc_id"]: r for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[2]["text"] == f"{own[3]} {own[4]}"
    (span,) = rows[2]["removed"]
    assert texts[2][span["start"] : span["end"]] == passage.upper() + "\n"
    for i in (0, 1, 4, 5, 6):
        assert (rows[i]["text"], rows[i]["removed"]) == (texts[i], [])
    assert rows[None]["text"] is None
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_passages_amid_sentences_go(spark):
    passage = " ".join(invented_words(1, 51, vocabulary=5000))
    own = [" ".join(invented_words(10 + i, 20, vocabulary=5000)) for i in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}.", f"{own[2]} {passage} {own[3]}."]
    docs = documents(spark, texts)
    first, second = repeated_passages.without_repeated_passages(docs).orderBy("doc.doc_id").collect()
    assert first["text"] == texts[0]
    assert second["text"].startswith(own[2]) and second["text"].endswith(f"{own[3]}.")
    assert len(second["text"].split()) <= 40 + 51 - repeated_passages.PASSAGE_WORDS


def test_common_lines_in_an_order_of_their_own_stay(spark):
    words = invented_words(3, 60, vocabulary=5000)
    texts = [f"{word}\n{' '.join(invented_words(100 + i, 12))}" for i, word in enumerate(words)]
    docs = documents(spark, [*texts, "\n".join(words)])
    got = {r["doc"]["doc_id"]: r["text"] for r in repeated_passages.without_repeated_passages(docs).collect()}
    assert got[60] == "\n".join(words)


def test_chosen_windows_leave_few_words_of_any_passage():
    hashes = repeated_passages.WordHashes()
    for seed in range(300):
        dice = random.Random(seed)
        passage = [w + "." * (dice.random() < 0.15) for w in invented_words(seed, 50, vocabulary=5000)]
        found = []
        for side in (1, 2):
            before, after = (invented_words(1000 * side + seed + i, 20, vocabulary=5000) for i in (0, 500))
            before[-1] += "." * dice.randrange(2)
            text = "".join(w + dice.choice("  \n") for w in before + passage + after)
            first, digests = repeated_passages.chosen_windows(text, hashes)
            found.append(dict(zip(digests.tolist(), first.tolist())))
        same = [found[1][d] for d in found[1].keys() & found[0].keys()]
        _, removed = repeated_passages.cut_passages(text, same, repeated_passages.PASSAGE_WORDS)
        assert len(removed) == 1, seed


def test_fingerprints_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TREE_SIZE", 8)
    from xxhash import xxh64_intdigest

    texts = list(TEXTS)
    for group in range(4):
        words = invented_words(group, 3000, vocabulary=5000)
        for copy in range(10):
            texts.append(" ".join(words))
            words[copy * 9] = f"edit{group}{copy}"
    docs = documents(spark, texts)
    found = {}
    for i, text in enumerate(texts):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        found[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in found if i != 3}
    for _ in group:
        for i in group:
            group[i] = min(group[j] for j in group if (found[i] ^ found[j]).bit_count() <= 2)
    rows = near_copies.near_copies(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["fingerprint"] % (1 << 64) == found[3 if r["doc_id"] is None else r["doc_id"]]
        if r["doc_id"] is not None:
            assert r["component_id"] == group[r["doc_id"]]
    assert len(set(group.values())) < len(group) - 15, "the made-up edits must form groups"
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {*group.values(), None}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = (" ".join(invented_words(i, 40)) for i in range(4))
    rows = [(None, one), (5, two), (5, two), (None, two), (7, two), (None, three), (None, three), (5, four)]
    kept = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, one), (5, two), (None, three), (5, four)])
    assert near_copies.one_of_each(kept.limit(0)).count() == 0


def test_long_chains_end_in_one_group(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "doc long, first long")
    got = {r["doc"]: r["first"] for r in near_copies.connected(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}
    assert near_copies.connected(links.limit(0)).count() == 0
