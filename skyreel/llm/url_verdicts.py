"""Allowing and blocking URLs: given rules first, then naive Bayes over words found in host names.

Host names run words together. They are split where a unigram model of the pages' own words makes
the split most likely, and multinomial naive Bayes, learned from the URLs that the rules decide,
scores the words of host and path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreel.sources.tables import stored

# The domain name system allows no longer label, so longer words of pages can't stand in a host name.
LONGEST_WORD = 63
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        own = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, own).otherwise(found)
    return found


def word_counts(html: DataFrame) -> DataFrame:
    """How often each word of a-z occurs in the text of all pages: word, n."""
    text = F.lower(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "))
    words = F.regexp_extract_all(text, F.lit(rf"\b[a-z]{{1,{LONGEST_WORD}}}\b"), F.lit(0))
    return html.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def most_likely_split(label: str, counts: dict[tuple[int, int], int], total: int) -> list[str]:
    """The split of ``label`` with the highest product of word probabilities (Viterbi).

    ``counts`` has the occurrences of the known words by start and end. An unknown word's
    probability falls tenfold with each letter.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(label) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get((start, end)) or 10.0 ** -(end - start)
            ways.append((best[start][0] + math.log(n / total), start))
        best.append(max(ways))
    words, end = [], len(label)
    while end:
        words.append(label[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """The words of each distinct host: host, words.

    Only the word counts that a part of some host name needs are looked up, by a join, so neither
    the words of all pages nor the hosts ever meet in one place.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    labels = hosts.select("host", F.posexplode(F.split("host", r"[^a-z0-9]+")).alias("at", "label"))
    names = labels.select("label").where("label != ''").distinct()
    ends = F.sequence(F.col("start") + 1, F.least(F.col("start") + LONGEST_WORD, F.length("label")))
    parts = (
        names.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("label") - 1)))
        .withColumn("end", F.explode(ends))
        .withColumn("word", F.expr("substring(label, start + 1, end - start)"))
    )
    known = parts.join(counts, "word").groupBy("label").agg(F.collect_list(F.struct("start", "end", "n")).alias("known"))

    def split(label: pa.Array, known: pa.Array) -> pa.Array:
        found = ({(k["start"], k["end"]): k["n"] for k in row or ()} for row in known.to_pylist())
        return pa.array(
            [most_likely_split(name, own, total) for name, own in zip(label.to_pylist(), found)], pa.list_(pa.string())
        )

    words = names.join(known, "label", "left").select(
        "label", F.arrow_udf(split, "array<string>")("label", "known").alias("own")
    )
    return (
        labels.join(words, "label")
        .groupBy("host")
        .agg(F.array_sort(F.collect_list(F.struct("at", "own"))).alias("all"))
        .select("host", F.flatten("all.own").alias("words"))
    )


def path_words(path: Column) -> Column:
    """Words of a path; all numbers count as one word."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(path), "[0-9]+", " 0 "), F.lit(r"[\p{L}0]+"), F.lit(0))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """A verdict on every page of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict.

    Where no rule fits, a URL is blocked if its words are likelier among blocked than among allowed
    URLs. Null and malformed URLs have no words and go with the larger class; without any decided
    URL all others are allowed. Repeated rows each get the same verdict.
    """
    found = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn(
        "ruled", longest_rule(F.col("host"), F.col("path"), rules)
    )
    urls = found.groupBy("host", "path").agg(F.count("*").alias("pages"), F.first("ruled.verdict").alias("ruled"))
    counts = stored(word_counts(pages.select("html")), "page-words")
    words = urls.join(host_words(urls.select("host").distinct(), counts), "host", "left").withColumn(
        "word", F.explode(F.concat(F.coalesce("words", F.array()), path_words(F.col("path"))))
    )
    words = stored(words.select("host", "path", "pages", "ruled", "word"), "url-words")

    blocked, allowed = (F.sum(F.when(F.col("ruled") == v, F.col("pages")).otherwise(0)) for v in ("block", "allow"))
    learned = words.where("ruled is not null").groupBy("word").agg(blocked.alias("blocked"), allowed.alias("allowed"))
    in_blocked, in_allowed, known = (
        n or 0 for n in learned.agg(F.sum("blocked"), F.sum("allowed"), F.count("*")).first()
    )
    urls_blocked, urls_allowed = (n or 0 for n in urls.agg(blocked, allowed).first())
    prior = math.log((urls_blocked + 1) / (urls_allowed + 1)) if urls_blocked + urls_allowed else -1.0
    # Each word adds the logarithm of its smoothed share in blocked over that in allowed URLs.
    unseen = math.log((in_allowed + known + 1) / (in_blocked + known + 1))
    weights = learned.select("word", (F.log((F.col("blocked") + 1) / (F.col("allowed") + 1)) + unseen).alias("weight"))
    scores = (
        words.where("ruled is null")
        .join(weights, "word", "left")
        .groupBy("host", "path")
        .agg(F.sum(F.coalesce("weight", F.lit(unseen))).alias("score"))
    )
    learned_verdict = F.when(F.coalesce("score", F.lit(0.0)) + prior > 0, "block").otherwise("allow")
    return found.join(scores, ["host", "path"], "left").select(
        "page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", learned_verdict).alias("verdict")
    )
