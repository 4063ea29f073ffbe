"""Removing passages that documents repeat, found by overlapping windows of three pieces.

A piece is a line, or a part of one that has over 25 words. Such lines are broken after words
with certain endings and at sentence ends, so that copies of a long passage are soon broken alike
whatever stands before them. A part has 25 words at most, so that whole lines of over 50 words
make three pieces at least. Every three consecutive pieces that are not blank form a window. A window's
first occurrence, by (doc_id, text hash, piece), stays; the pieces of later ones go. As
windows overlap, a long repeated passage is covered by its windows together, and
their merged pieces are cut as one, blank lines between them included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_PIECES = 3
# Text without spaces counts as a word for every 40 characters. Possessive, so that no word is ever read in two ways.
_WORD = r"(?:\S{1,40}+\s*+)"
# About every eighth word in Latin letters ends in three letters of the alphabet's first half.
_ENDING = r"(?:[a-m]{3}|[0-4]{3})\s"
# A line of up to 25 words; or 4 to 25 words up to such an ending, or 12 to 25 up to a sentence end, whichever comes first;
# or as many as there are, up to 25; or a blank line.
PIECE = (rf"\A\s*+{_WORD}{{1,25}}+\z|\s*+{_WORD}{{4,11}}?(?<={_ENDING})|\s*+{_WORD}{{12,25}}?(?<={_ENDING}|[.!?]\s{{1,3}}|[。！？])"
         rf"|\s*+{_WORD}{{1,25}}+|\s++|\A\z")


def dedup_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """`docs` with repeated passages removed from `text`; all rows and columns stay.

    A later occurrence that overlaps the first one in the same document loses only the pieces beyond it.
    Null and empty texts, and texts with fewer than three pieces that are not blank, stay as they are.
    Rows with equal doc_id and text count as one document and keep equal texts; null doc_ids come first.
    An empty table gives an empty table. `removed` names a column for the number of lines removed whole, if given.
    """
    rows = docs.select(F.struct("*").dropFields("text").alias("row"), *_identity(), F.col("text").cast("string").alias("text"))
    spans = _later_windows(rows).groupBy("doc", "text_key").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("covered"))
    # `pieces` stays a column of its own: it is used more than once, so it is made once for each row.
    cut = (rows.join(spans, ["doc", "text_key"], "left")
           .withColumn("pieces", F.when(F.col("covered").isNotNull(), _pieces(F.col("text"))))
           .withColumn("kept", F.transform(F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "covered"),
                                           lambda i: F.get("pieces", i))))
    # Pieces of one line follow each other as they did; a line break stands between those of different lines.
    joined = F.array_join(F.transform("kept", lambda p, i: F.concat(
        F.when((i > 0) & (F.get("kept", i - 1)["line"] != p["line"]), "\n").otherwise(""), p["text"])), "")
    clean = F.when(F.col("covered").isNull(), F.col("text")).otherwise(joined)
    fields = [clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    if removed:
        lines = F.element_at("pieces", -1)["line"] + 1
        fields.append(F.coalesce(lines - F.size(F.array_distinct(F.transform("kept", lambda p: p["line"]))), F.lit(0)).alias(removed))
    return cut.select(*fields)


def _identity() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
            F.xxhash64("text").alias("text_key")]


def _pieces(text: Column) -> Column:
    """(line, text) of each piece; a line's pieces joined are the line."""
    broken = lambda line, i: F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)),
                                         lambda p: F.struct(i.alias("line"), p.alias("text")))
    return F.flatten(F.transform(F.split(text, "\n", -1), broken))


def _later_windows(rows: DataFrame) -> DataFrame:
    """(doc, text_key, first, last): pieces of each window that occurred before."""
    # Two hashes with different seeds make 128 bits, so that different windows do not meet in a large corpus.
    # Spaces around a piece do not count: they differ between the end of a line and its middle.
    piece = lambda p, i: F.struct(i.alias("at"), (F.trim(p["text"]) != "").alias("full"), F.xxhash64(F.trim(p["text"])).alias("a"),
                                  F.xxhash64(F.lit(1), F.trim(p["text"])).alias("b"))
    # Stored, so that the filter and the windows do not break the texts again.
    pieces = (rows.select("doc", "text_key", F.transform(_pieces(F.col("text")), piece).alias("all"))
              .select("doc", "text_key", F.filter("all", lambda x: x["full"]).alias("pieces"))
              .where(F.size("pieces") >= WINDOW_PIECES).select("doc", "text_key", "pieces.at", "pieces.a", "pieces.b").checkpoint())
    part = lambda i, name: [F.get(name, i + k) for k in range(WINDOW_PIECES)]
    window = lambda i: F.struct(F.get("at", i).alias("first"), F.get("at", i + WINDOW_PIECES - 1).alias("last"),
                                F.xxhash64(*part(i, "a")).alias("a"), F.xxhash64(*part(i, "b")).alias("b"))
    windows = pieces.select("doc", "text_key", F.explode(
        F.transform(F.sequence(F.lit(0), F.size("at") - WINDOW_PIECES), window)).alias("w")).select("doc", "text_key", "w.*")
    here = F.struct("doc", "text_key", "first", "last")
    # Windows are shuffled once: each meets its first occurrence among the equal ones.
    found = windows.withColumn("origin", F.min(here).over(Window.partitionBy("a", "b"))).where(here != F.col("origin"))
    same = (F.col("doc") == F.col("origin.doc")) & (F.col("text_key") == F.col("origin.text_key"))
    beyond = F.when(same, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return found.select("doc", "text_key", beyond.alias("first"), "last").where("first <= last")
