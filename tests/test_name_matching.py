"""Matching of misspelt names against a comparison with every directory name."""

import random

from skyreel.operators.name_matching import match_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def matched(spark, names, directory):
    frames = [spark.createDataFrame([(n,) for n in side], "name string") for side in (names, directory)]
    rows = match_names(*frames).collect()
    assert len(rows) == len({r.name for r in rows})
    return {r.name: (r.match, r.distance) for r in rows}


def test_matches_are_those_of_a_full_comparison(spark):
    rng = random.Random(5)
    # Made-up names over few letters, so that many lie close together.
    directory = {"".join(rng.choices("ABÖ😀", k=rng.randint(0, 9))) for _ in range(150)}
    directory |= {"".join(rng.choices("ABCDEFGH ,", k=rng.randint(10, 40))) for _ in range(100)}
    names = {"".join(rng.choices("ABÖ😀", k=rng.randint(0, 11))) for _ in range(150)}
    for name in sorted(directory):
        text = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randint(0, len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "A", "Ö", "X"])
        names.add("".join(text))
    names, directory = ({n.strip(" ") for n in side} for side in (names, directory))
    expected = {}
    for name in names:
        distance, match = min((edits(name, d), d) for d in directory)
        expected[name] = (match, distance) if distance <= 2 else (None, None)
    assert matched(spark, names, directory) == expected
    assert {d for _, d in expected.values()} == {None, 0, 1, 2}


def test_case_spaces_nulls_and_empty_tables(spark):
    assert matched(spark, [" zürcih ", "ZÜRCIH", None, "OSLO"], ["zürich  ", None]) == {"ZÜRCIH": ("ZÜRICH", 2), "OSLO": (None, None)}
    assert matched(spark, ["OSLO"], []) == {"OSLO": (None, None)}
    assert matched(spark, [], ["OSLO"]) == {}
    assert matched(spark, ["A" * 400 + "B"], ["A" * 400]) == {"A" * 400 + "B": ("A" * 400, 1)}
