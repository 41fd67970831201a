"""Misspelt names matched to a directory by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreel.sources.tables import stored

MOST_EDITS = 2
# Names are cut into four parts; two edits leave at least two of them whole.
PARTS = 4
PART_PAIRS = [(i, j) for i in range(PARTS) for j in range(i + 1, PARTS)]


def plain_name(name: Column | str) -> Column:
    """The name without outer spaces, in upper case."""
    return F.upper(F.trim(name))


def _parts(name: str, moved: tuple[str, str] = ("0", "0")) -> list[Column]:
    """The two parts that ``pair`` names, of a directory name of ``length`` characters, each read at its own
    place plus ``moved``."""
    parts = []
    for part, key, shift in zip(("pair.i", "pair.j"), ("first", "second"), moved):
        start, end = f"floor(length * {part} / {PARTS})", f"floor(length * ({part} + 1) / {PARTS})"
        parts.append(F.expr(f"substring({name}, int({start} + {shift} + 1), int({end} - {start}))").alias(key))
    return parts


def _moves() -> list[Column]:
    """How far two edits can move the first and second kept part and the end of a name."""
    reach = range(-MOST_EDITS, MOST_EDITS + 1)
    return [
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(end).alias("end"))
        for i in reach for j in reach for end in reach
        if abs(i) + abs(j - i) + abs(end - j) <= MOST_EDITS
    ]


def match_names(names: DataFrame, directory: DataFrame) -> DataFrame:
    """For each distinct ``name`` in ``names`` the nearest one in ``directory``: name, match, distance.

    The distance counts inserted, deleted and replaced characters. Ties go to the first name in code-point
    order. Names with none within two edits have a null match and distance. Case and outer spaces don't
    matter; null names are left out.

    Only names that share two of four parts, at places that two edits allow, are compared, and a part pair
    holds half of a name's characters. No step compares all names.
    """
    sought, known = (
        stored(df.select(plain_name("name").alias("name")).where("name is not null").distinct(), "names")
        for df in (names, directory)
    )
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in PART_PAIRS]))
    keys = ["length", "pair", "first", "second"]
    parts = known.select(F.col("name").alias("match"), F.char_length("name").alias("length"), pairs.alias("pair"))
    parts = parts.select("match", "length", "pair", *_parts("match"))
    moved = sought.select("name", pairs.alias("pair")).select("*", F.explode(F.array(*_moves())).alias("move"))
    moved = moved.withColumn("length", F.char_length("name") - F.col("move.end")).where("length >= 0")
    moved = moved.select("name", "length", "pair", *_parts("name", ("move.i", "move.j")))
    near = (
        moved.distinct()
        .join(parts, keys)
        .withColumn("distance", F.levenshtein("name", "match", MOST_EDITS))
        .where(F.col("distance") >= 0)
        .groupBy("name")
        .agg(F.min(F.struct("distance", "match")).alias("nearest"))
    )
    return sought.join(near, "name", "left").select("name", "nearest.match", "nearest.distance")
