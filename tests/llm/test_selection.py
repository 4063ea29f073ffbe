import math
import os

import pytest
from pyspark.sql import functions as F

from tickforge.llm import mixing, quality, url_filter

RULES = [("com/", "allow"), ("bad.com/en/", "block")]


def test_every_prefix_of_the_schedule_is_within_a_block_of_its_target():
    quotas = mixing.cycle_quotas({"a": 5, "b": 3, "c": 1.7, "d": 0.001}, 1000)
    slots = mixing.earliest_deadline_first(quotas)
    assert sorted(s for x in slots.values() for s in x) == list(range(1000))
    for source, own in slots.items():
        for k, slot in enumerate(own):
            assert abs(k + 1 - (slot + 1) * quotas[source] / 1000) < 1


def test_mixture_keeps_all_rows_and_holds_weights_until_a_source_ends(spark):
    rows = [(i, "a" if i % 3 else "b", 10) for i in range(3000)] + [(9000, None, None), (9001, "b", 500), (9001, "b", 500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_at int")
    mixed = mixing.mixed(docs, F.col("mix_at"), 100, {"a": 0.5, "b": 0.4, "": 0.1}).orderBy("mix_slot", "mix_at").select("row.*").collect()
    assert sorted((r.doc_id, r.source or "") for r in mixed) == sorted((i, s or "") for i, s, _ in rows)
    share = sum(r.source == "a" for r in mixed[:1500]) / 1500
    assert abs(share - 5 / 9) < 0.06
    assert mixing.mixed(docs.limit(0), F.col("mix_at"), 100).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    table = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    docs, labels = table("documents"), table("labels")
    model = quality.fit_quality(docs, labels)
    held = docs.join(labels.where(quality.held_out(F.col("doc_id"))), "doc_id").select(
        "quality", quality.quality_score(model, F.col("text")).alias("score")).toPandas()
    right = (held.score >= quality.GOOD) == held.quality
    assert right.mean() > 0.97
    assert (held.score[held.quality == 1] >= quality.GOOD).mean() > 0.99


def test_quality_without_labels_and_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    scores = [r.score for r in docs.select(quality.quality_score(model, F.col("text")).alias("score")).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("url, expected", [
    ("HTTP://WWW.Bad.com/en/a?x#y", ("www.bad.com", "/en/a", "bad.com/en/", "block")),
    ("http://notbad.com/en/", ("notbad.com", "/en/", "com/", "allow")),
    ("http://bad.com?u=http://x.org/", ("bad.com", "", None, None)),
    ("no mark", ("", "", None, None)), (None, ("", "", None, None))])
def test_url_parts_and_longest_rule(spark, url, expected):
    host, path = url_filter.url_parts(F.col("url"))
    row = spark.createDataFrame([(url,)], "url string").select(host.alias("h"), path.alias("p")).select(
        "h", "p", url_filter.matching_rule(F.col("h"), F.col("p"), RULES).alias("r")).first()
    assert (row.h, row.p, row.r and row.r.rule, row.r and row.r.verdict) == expected


def test_joined_words_are_split_and_decide(spark):
    assert url_filter.segment("cheappillsq", {"cheap": 50, "pills": 40, "pill": 3, "s": 2}, 100) == ["cheap", "pills", "q"]
    pages = [(i, f"http://cheappills{i}.bad.com/en/x") for i in range(20)] + [(i, f"http://goodnews{i}.com/a") for i in range(20, 40)]
    pages += [(50, "http://pillscheap.org/"), (51, "http://newsgood.org/"), (51, "http://newsgood.org/"), (52, None)]
    texts = spark.createDataFrame([("cheap pills good news " * 9,), (None,)], "text string")
    frame = spark.createDataFrame(pages, "page_id long, url string")
    found = url_filter.judge(frame, texts, RULES)
    verdicts = {r.page_id: r.verdict for r in found.collect()}
    assert found.count() == len(pages) and (verdicts[50], verdicts[51]) == ("block", "allow")
    assert url_filter.judge(frame.limit(0), texts, RULES).count() == 0


def test_words_are_found_whatever_their_length_and_cuts_are_the_likeliest(spark):
    long = "incomprehensibilitiesness"
    texts = spark.createDataFrame([(f"{long} ab abc c d cd a b " * 3 + "cd cd abc",)], "text string")
    times = {r.word: r.times for r in url_filter.word_frequencies(texts).collect()}
    total = sum(times.values()) + 1

    def cuts(part):
        return [[]] if not part else [[part[:n], *rest] for n in range(1, len(part) + 1) for rest in cuts(part[n:])]

    def likelihood(words):
        return math.prod(times[w] / total if w in times else 0.1 ** len(w) / total for w in words)
    parts = ["abcd", "abcdxab", "cdcdabc", "xyz", "aabbccdd"]
    frame = spark.createDataFrame([(p,) for p in [*parts, long + "ab"]], "part string")
    found = {r.part: r.words for r in url_filter.segmented_parts(frame, url_filter.word_frequencies(texts)).collect()}
    assert found.pop(long + "ab") == [long, "ab"]
    for part, words in found.items():
        assert "".join(words) == part
        assert math.isclose(likelihood(words), max(map(likelihood, cuts(part))))
