"""Allowing or blocking pages by their url: rules first, then a classifier of the words in host and path.

Hosts often join words without a mark between them. Each distinct host part is cut into the
most likely words by the Viterbi algorithm over word frequencies of a text corpus; only
frequencies of substrings that occur in hosts are looked up, by a join. A multinomial naive
Bayes model is counted on the pages that rules decide, and decides the others by their tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_WORD = 63  # letters in a part of a host name, by the rules of domain names; a longer word cannot occur in one
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty for null and for urls without '://'."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null.

    A rule (host and path start, allow or block) fits its host and all subdomains. Rules are a short list: each
    page is compared with them all.
    """
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def word_frequencies(texts: DataFrame) -> DataFrame:
    """(word, times) of all a-z words of up to `LONGEST_WORD` letters in column `text`."""
    words = texts.select(F.explode(F.split(F.translate("text", UPPER, LOWER), r"[^\p{L}]+")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("times")).where(F.col("word").rlike(f"^[a-z]{{1,{LONGEST_WORD}}}$"))


def segment(part: str, times: dict[str, int], total: int) -> list[str]:
    """The most likely words that make up `part`; unseen ones cost ten times more for each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(part) + 1):
        best.append(max((best[start][0] + (math.log(times[w] / total) if (w := part[start:end]) in times
                                           else -math.log(total) - (end - start) * math.log(10)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(part)
    while end:
        words.append(part[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segmented_parts(parts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(part, words) for each distinct `part` of letters."""
    total = (frequencies.agg(F.sum("times")).first()[0] or 0) + 1
    pieces = (parts.select("part", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("at"))
              .select("part", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("part") - F.col("at") + 1))).alias("n"))
              .select("part", F.substr("part", "at", "n").alias("word")))
    known = (pieces.join(frequencies, "word").groupBy("part")
             .agg(F.map_from_entries(F.collect_set(F.struct("word", "times"))).alias("times")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [segment(p, dict(t or {}), total) for p, t in zip(batch.part, batch.times)]
            yield pd.DataFrame({"part": batch.part, "words": words})

    return parts.join(known, "part", "left").mapInPandas(run, "part string, words array<string>")


def judge(pages: DataFrame, texts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of `pages` (page_id, url).

    `texts` (text) gives the word frequencies. Pages that a rule fits have its verdict, the others the more likely one of
    the model; without pages decided by rules, or in a tie, it allows. Null urls have an empty host and path.
    Repeated rows are each judged; an empty table gives none. Parts and tokens that most hosts share, such as `com`,
    meet in one partition of a join; adaptive execution splits it.
    """
    host, path = url_parts(F.col("url").cast("string"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = split.select("host", "path").distinct().withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    places = places.select("host", "path", "found.*").checkpoint()
    # The words of each distinct host, cut once.
    marks = places.select("host").distinct().select("host", F.explode(F.split("host", "[^a-z]+")).alias("part")).where("part <> ''")
    words = segmented_parts(marks.select("part").distinct(), word_frequencies(texts).checkpoint())
    of_hosts = marks.join(words, "part").select("host", F.explode("words").alias("word"))
    in_host = places.join(of_hosts, "host").select("host", "path", "verdict", F.concat(F.lit("host "), "word").alias("token"))
    in_path = (places.select("host", "path", "verdict", F.explode(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "0"),
                                                                          r"[^\p{L}\p{N}]+")).alias("word"))
               .where("word <> ''").select("host", "path", "verdict", F.concat(F.lit("path "), "word").alias("token")))
    tokens = in_host.union(in_path).checkpoint()
    learned = _word_weights(tokens)
    prior = places.agg(F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).first()
    start = math.log((prior[0] + 1) / (prior[1] + 1))
    scores = (tokens.where("verdict is null").join(learned, "token").groupBy("host", "path").agg(F.sum("weight").alias("weight")))
    model = F.when(F.coalesce("weight", F.lit(0.0)) + start >= 0, "allow").otherwise("block")
    judged = (places.join(scores, ["host", "path"], "left")
              .select("host", "path", "rule", F.coalesce("verdict", model).alias("verdict")))
    return split.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")


def _word_weights(tokens: DataFrame) -> DataFrame:
    """(token, weight): log of how much likelier a token is on allowed than on blocked pages, with add-one smoothing."""
    counts = (tokens.where("verdict is not null").groupBy("token")
              .agg(F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")))
    distinct, allowed, blocked = (x or 0 for x in counts.agg(F.count(F.lit(1)), F.sum("allowed"), F.sum("blocked")).first())
    weight = F.log((F.col("allowed") + 1) / F.lit(allowed + distinct + 1)) - F.log((F.col("blocked") + 1) / F.lit(blocked + distinct + 1))
    return counts.select("token", weight.alias("weight"))
