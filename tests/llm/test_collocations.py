import random
import re
from collections import Counter

import numpy as np
import pytest

from tickforge.llm import collocations as co


def by_definition(docs, max_words, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if a >= min_count}
    found = {}
    for (lang, words), a in often.items():
        around = (b for (other, longer), b in often.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer))))
        if len(words) < 2 or any(b >= a for b in around):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, totals[lang], -s) for lang, rows in found.items()
                  for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("seed", range(2))
def test_phrases_equal_counting_all(spark, seed, monkeypatch):
    monkeypatch.setattr(co, "BLOCK_BYTES", 2000)
    rng = random.Random(seed)
    words = ["new", "York", "city", "of", "the", "ÉTÉ", "a\x00b", "x", "y z", *(f"w{i}" for i in range(9))]
    fixed = ["New york city of the", "the x y x x", "of the city"]
    text = lambda: "".join(rng.choice(fixed if rng.random() < 0.3 else words) + rng.choice([" ", " ", "  ", "\t", ". ", "\r\n", ","])
                           for _ in range(rng.randrange(60)))
    docs = [(text(), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(250)] + [("", "en"), (None, "fr"), ("x " * 3000, "de")]
    frame = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 as a", "'x' as word").repartition(3)
    found = co.collocations(frame, min_count=12, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = by_definition(docs, 5, 12, 40)
    assert len(expected) > 60
    assert sorted(map(tuple, found.collect())) == expected


def test_stored_tables_grow_with_phrases_and_not_with_their_occurrences(spark, tmp_path, monkeypatch):
    def stored(copies):
        folder = tmp_path / str(copies)
        monkeypatch.setattr(co, "fresh_dir", lambda *_: str(folder))
        docs = spark.range(0, copies, 1, 2).selectExpr("'the north of new york city' as text", "'en' as lang")
        assert sorted(map(tuple, co.collocations(docs).select("phrase", "a").collect())) == [
            ("north of new york city", copies), ("the north of new york", copies)]
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    assert stored(20_000) < 1.2 * stored(200)


def test_more_frequent_words_than_can_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(co, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(co, "GROUP_WORDS", 50)
    rng = random.Random(5)
    docs = [(" ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(80)), rng.choice(["en", "fr"])) for _ in range(200)]
    found = co.collocations(spark.createDataFrame(docs, "text string, lang string").repartition(3), min_count=5, top=500)
    assert sorted(map(tuple, found.collect())) == by_definition(docs, 5, 5, 500)


def test_numbers_of_all_sizes_are_read_back():
    rows = np.array([[1, 127, 128, 0, 0], [16_383, 16_384, 2_097_151, 2_097_152, 2**31 - 1]])
    data, sizes = co._packed(rows)
    numbers, ends = co._unpacked(np.frombuffer(data, np.uint8))
    assert numbers.reshape(-1, 5).tolist() == rows.tolist()
    assert (ends[4::5] + 1).tolist() == np.cumsum(sizes).tolist()


def test_no_texts_and_no_frequent_phrases(spark):
    docs = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert co.collocations(docs).count() == 0
    assert co.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    big = 3_000_000_000_000
    phrases = spark.createDataFrame([("en", "a b", big), ("en", "a", big), ("en", "b", big + 1)], "lang string, phrase string, a long")
    totals = spark.createDataFrame([("en", 7 * big)], "lang string, n long")
    found = co._scored(phrases.limit(1), phrases, totals).first()
    assert found.score == 1000 * big * 7 * big // (big * (big + 1))
