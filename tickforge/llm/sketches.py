"""Document fingerprints that estimate containment between texts of very different length.

A text's sketch keeps every shingle hash below a fixed fraction of the hash range. Sketches of
any length are then samples of the same kind: the sketch of a joined corpus is the union of
its parts' sketches, and the share of the smaller sketch that the larger one holds estimates
how much of the smaller text the larger one contains. The smallest hash is always kept, so
that a short text has a sketch too.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 0.25
STRETCHES_PER_PARTITION = 4


def with_sketch(docs: DataFrame, text: str, sketch: str, fraction: float = FRACTION) -> DataFrame:
    """Add `sketch`: sorted distinct shingle hashes of column `text` below `fraction` of the range, and the smallest.

    Shingles are five consecutive lower-case words; shorter texts are one shingle. Null, empty and blank
    texts have an empty sketch.
    """
    limit = int(-2**63 + fraction * 2**64)
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    # Columns of their own that are used more than once, so that they are computed once for each row.
    hashed = docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    start = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0)))
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)])
    hashes = F.when(F.size("_words") > 0, F.transform(start, shingle)).otherwise(F.array().cast("array<long>"))
    hashed = hashed.withColumn("_hashes", hashes)
    least = F.array_min("_hashes")
    kept = F.filter("_hashes", lambda h: h < limit)
    kept = F.when((F.size(kept) == 0) & (F.size("_hashes") > 0), F.array(least)).otherwise(kept)
    return hashed.withColumn(sketch, F.array_sort(F.array_distinct(kept))).drop("_words", "_hashes")


def containment(a: str, b: str, texts: tuple[str, str], fraction: float = FRACTION) -> Column:
    """Estimated share of the smaller text's shingles that the other text has, 0 to 1; 1 for two texts without words.

    `a` and `b` name the sketches of the columns `texts`. A short text may have no hash below the threshold, so that
    its sketch is no sample of the same kind; then all shingles of both texts are compared.
    """
    limit = int(-2**63 + fraction * 2**64)
    no_sample = lambda sketch: F.coalesce(F.get(sketch, F.lit(0)) >= limit, F.lit(False))
    whole = _share(*map(_shingles, texts))
    return F.when(no_sample(a) | no_sample(b), whole).otherwise(_share(F.col(a), F.col(b)))


def _share(a: Column, b: Column) -> Column:
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def _shingles(text: str) -> Column:
    """Hashes of a text's distinct shingles, as a single expression for the few rows that need them."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
    hashed = lambda w: F.transform(starts(w), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
    # A lambda's argument is computed once, a repeated expression each time.
    found = F.get(F.transform(F.array(words), hashed), F.lit(0))
    return F.when(F.size(words) > 0, F.array_distinct(found)).otherwise(F.array().cast("array<long>"))


def as_text(sketch: str) -> Column:
    """A sketch as one string: its hashes as 16 hex digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next_<c>` for each of `columns`: its value in the row of the next doc_id; the last row takes the first one's.

    Rows are dealt to stretches of the doc_id range, cut at approximate quantiles. A stretch's first row is also
    sent to the stretch before, so one shuffle is enough and no task sees more than a stretch. Null doc_ids come first.
    """
    doc = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    stretches = STRETCHES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = docs.select(doc.alias("doc"))
    first, cuts = at.agg(F.min("doc"), F.percentile_approx("doc", [k / stretches for k in range(1, stretches)],
                                                           20 * stretches)).first()
    # A quantile is a value of the column, so each cut is the first doc_id of its stretch. Very large ids can share a
    # cut, as doubles are coarser; all of them are then sent on, and the order by doc_id finds the first.
    cuts = sorted({c for c in cuts or [] if c > first and not math.isinf(c)})
    dealt = docs.withColumn("_doc", doc)
    if cuts:
        dealt = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_doc", outputCol="_stretch").transform(dealt)
    else:
        dealt = dealt.withColumn("_stretch", F.lit(0.0))
    here = lambda where, again: F.struct(where.alias("stretch"), F.lit(again).alias("again"))
    places = (F.when(F.col("_doc") == F.lit(first), F.array(here(F.col("_stretch"), 0), here(F.lit(float(len(cuts))), 1)))
              .when(F.col("_doc").isin(cuts), F.array(here(F.col("_stretch"), 0), here(F.col("_stretch") - 1, 1)))
              .otherwise(F.array(here(F.col("_stretch"), 0))))
    order = Window.partitionBy("_place.stretch").orderBy("_place.again", "doc_id", "_tie")
    return (dealt.withColumn("_tie", F.xxhash64(*columns)).withColumn("_place", F.explode(places))
            .withColumn("_next", F.lead(F.struct(*columns)).over(order)).where("_place.again = 0")
            .withColumns({f"next_{c}": F.col("_next")[c] for c in columns})
            .drop("_doc", "_stretch", "_tie", "_place", "_next"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint beside those of an edited copy and of the next document, with their likeness.

    The edited copy has the text's last half, floor(n_chars / 2) characters, replaced by as many first characters of
    the next document by doc_id, or all it has. Null texts count as empty; rows that share a doc_id follow each
    other; a single document is its own next one; an empty table gives an empty one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next(with_sketch(texts, "text", "sketch"), ["text", "sketch"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substr("next_text", F.lit(1), half))
    pairs = with_sketch(pairs.withColumn("edited", edited), "edited", "edited_sketch")
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        as_text("sketch").alias("fingerprint"), as_text("edited_sketch").alias("edited_fingerprint"),
                        containment("sketch", "edited_sketch", ("text", "edited")).alias("near_edited"),
                        containment("sketch", "next_sketch", ("text", "next_text")).alias("near_next"))
