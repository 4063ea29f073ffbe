import numpy as np
import pytest

from tickforge.llm import simhash, sketches, vector_links
from tickforge.llm.components import components
from tickforge.llm.line_dedup import dedup_lines


def text_by_id(frame):
    return {r.doc_id: r.text for r in frame.collect()}


def test_later_passages_go_and_first_ones_stay(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "r\nr\nr\nr\nr"), (7, "b\nc\ny"), (8, "a\nb\nc\nd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' as kept", "1 as doc")
    found = dedup_lines(docs, removed="gone")
    assert found.columns == ["doc_id", "text", "kept", "doc", "gone"]
    assert text_by_id(found) == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: None, 5: "", 6: "r\nr\nr", 7: "b\nc\ny", 8: ""}
    assert {r.doc_id: r.gone for r in found.collect()}[2] == 5


def test_repeated_passages_of_one_or_two_lines_go(spark):
    words = lambda name, n: " ".join(f"{name}{i}" + "." * (i % 15 == 14) for i in range(n))
    one, two = words("a", 51), words("b", 26) + "\n" + words("c", 25)
    rows = [(1, f"{one}\n{two}"), (2, f"x\n{one}\ny"), (3, f"x\n{two}\n\ny"), (4, f"{words('d', 15)} {one}\nz"), (5, words("a", 30)),
            (6, f" {words('e', 80)}\t \n\t\n{'f' * 300}  g\n"), (7, one)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed="gone").collect()
    assert {r.doc_id: (r.text, r.gone) for r in found} == {
        1: (rows[0][1], 0), 2: ("x\ny", 1), 3: ("x\n\ny", 2), 4: (words("d", 15) + " \nz", 0), 5: (words("a", 30), 0),
        6: (rows[5][1], 0), 7: ("", 1)}


@pytest.mark.parametrize("stop", [7, 10**9])
def test_long_passages_go_whatever_stands_before_them(spark, stop):
    random = np.random.default_rng(11)
    words = ["".join(random.choice(list("etaoinshrdlucmf"), random.integers(2, 9))) for _ in range(1000)]
    passage = " ".join(w + "." * (i % stop == stop - 1) for i, w in enumerate(words))
    before = ["", "An added one. ", "one ", "two more words, then five: "]
    docs = spark.createDataFrame([(i, f"{b}{passage} end {i}") for i, b in enumerate(before)], "doc_id long, text string")
    found = text_by_id(dedup_lines(docs))
    assert found[0] == f"{passage} end 0"
    assert all(len(found[i].split()) < 80 and found[i].startswith(before[i][:3]) for i in (1, 2, 3))


def test_line_dedup_equals_a_plain_reading(spark):
    random = np.random.default_rng(2)
    texts = ["\n".join(random.choice(["a", "b", "c", "d", "e f", "", " "], random.integers(0, 14))) for _ in range(150)]
    first, covered = {}, {}
    windows = []
    for doc, text in enumerate(texts):
        full = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]
        windows += [(tuple(x for _, x in full[k:k + 3]), doc, full[k][0], full[k + 2][0]) for k in range(len(full) - 2)]
    for key, doc, start, end in windows:
        origin = first.setdefault(key, (doc, start, end))
        if origin != (doc, start, end):
            covered.setdefault(doc, set()).update(range(max(start, origin[2] + 1) if origin[0] == doc else start, end + 1))
    expected = {doc: "\n".join(x for i, x in enumerate(text.split("\n")) if i not in covered.get(doc, ())) for doc, text in enumerate(texts)}
    assert text_by_id(dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))) == expected


def test_line_dedup_of_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc\nd")], "doc_id long, text string")
    assert sorted(r.text for r in dedup_lines(docs).collect()) == ["", "", "a\nb\nc\nd"]
    assert dedup_lines(docs.limit(0)).count() == 0


def test_long_text_with_many_repeated_lines(spark):
    lines = [f"line {i % 5000}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert dedup_lines(docs).first().text.split("\n")[:4998] == lines[:4998]


def test_windows_of_lines_are_shuffled_once(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\nd") for i in range(3)], "doc_id long, text string")
    plan = dedup_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(a#") == 1


def brute_components(ids, links):
    least = dict(zip(ids, ids))
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_stars_and_single_nodes(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 60)] + [(7, 7), (200, 200), (300, 299), (299, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == brute_components(sorted({x for p in links for x in p}), links)


def test_simhash_links_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.integers(0, 2**63, 40)
    bits = {int(b) for b in base}
    for b in base[:20]:
        for _ in range(12):  # chains of small changes
            b = int(b) ^ sum(1 << int(k) for k in random.choice(63, random.integers(1, 5), replace=False))
            bits.add(b)
    bits = sorted(bits)
    pairs = [(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 3]
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    found = {r.node: r.component for r in components(simhash.linked_fingerprints(frame, 3)).collect()}
    expected = brute_components(bits, pairs)
    assert {b: found.get(b, b) for b in bits} == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "One two three four"), (2, "one TWO three  four"), (9, None), (8, " "), (5, "other words are here"), (5, "other words are here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as component_id")
    assert sorted(r.doc_id for r in simhash.first_of_each_group(docs).collect()) == [2, 5, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    blank = simhash.near_duplicates(docs).where("doc_id = 9").first()
    assert (blank.fingerprint, blank.component_id) == ("0" * 16, 8)


def test_sketches_estimate_containment(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:1000])), (3, None), (4, "one two"), (5, "One  two")]
    found = {r.doc_id: r for r in sketches.compare_with_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].near_next > 0.99 and found[1].near_edited > 0.98  # all its words are in the first text
    assert found[4].fingerprint == found[5].fingerprint and found[4].near_next == 1
    assert (found[3].n_chars, found[3].fingerprint, found[2].near_next) == (0, "", 0)
    assert sketches.compare_with_edited(spark.createDataFrame(rows[:0], "doc_id long, text string")).count() == 0


def test_vector_links_equal_all_pairs_with_odd_vectors(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(60, 16))
    vectors = [c + random.normal(scale=0.05, size=16) for c in centres for _ in range(20)] + [centres[0]] * 30
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None] * 8), (9004, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_links.linked_vectors(frame).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.95 * (near.sum() - len(rows))
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    assert vector_links.linked_vectors(frame.limit(0)).count() == 0


def test_recall_sees_links_lost_in_small_groups(spark):
    turn = lambda degrees: np.array([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))])
    pairs = [np.concatenate([np.eye(80)[k], turn(d)]) for k in range(80) for d in (0, 10)]
    ball = [np.concatenate([np.zeros(80), turn(180 + k / 500)]) for k in range(1000)]
    rows = [(i, 1, (v / np.linalg.norm(v)).tobytes()) for i, v in enumerate(pairs + ball)]
    distinct = spark.createDataFrame(rows, "point long, copies long, unit binary")
    links = lambda lost: spark.createDataFrame([(i, int(i >= lost) if i < 160 else 999) for i, _, _ in rows], "point long, links long")
    assert vector_links.recall(distinct, links(0), 0.95) == 1
    assert vector_links.recall(distinct, links(80), 0.95) < 0.9  # though over 99.9 % of all links are there


def test_too_many_missing_links_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "WIDENINGS", (1,))
    monkeypatch.setattr(vector_links, "recall", lambda *_: 0.9)
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id long, embedding array<double>")
    with pytest.raises(RuntimeError, match="90.0%"):
        vector_links.linked_vectors(frame)


@pytest.mark.parametrize("text, words", [("a b", 3), ("A b c", 3)])
def test_short_texts_are_one_shingle(text, words):
    import xxhash
    assert simhash.fingerprint(text, words) == xxhash.xxh64_intdigest(text.lower().encode(), 42)


def test_next_documents_of_ids_beyond_doubles(spark):
    ids = [2**53 + i for i in range(40)] + [5, None]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.next_text for r in sketches.with_next(docs, ["text"]).collect()}
    in_order = [None, 5, *ids[:40]]
    assert found == {a: f"text {b}" for a, b in zip(in_order, in_order[1:] + in_order[:1])}


def test_contained_short_texts_are_seen_and_long_ones_estimated(spark):
    rng = np.random.default_rng(5)
    texts = []
    for n in [7] * 60 + [900] * 10:
        words = [f"w{i}" for i in rng.integers(0, 10_000, n)]
        texts += [" ".join(words), " ".join(["before", *words, *(f"v{i}" for i in rng.integers(0, 10_000, 500))])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.near_next for r in sketches.compare_with_edited(docs).collect()}

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}
    for i, (text, following) in enumerate(zip(texts, texts[1:] + texts[:1])):
        a, b = shingles(text), shingles(following)
        assert abs(found[i] - len(a & b) / min(len(a), len(b))) < 1e-9


@pytest.mark.parametrize("spread", [0.05, 0.16, 0.3])
def test_dense_groups_split_over_tasks_equal_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_links, "BLOCK_POINTS", 300)
    random = np.random.default_rng(7)
    ball = random.normal(size=32) + random.normal(scale=spread, size=(1500, 32))
    vectors = np.concatenate([ball, ball[:50], random.normal(size=(500, 32))])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_links.linked_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    if spread < 0.3:
        assert {found[i].component_id for i in range(1550)} == {0}
