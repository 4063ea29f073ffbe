"""The corpus operations over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import (bpe, collocations, lexical_search, line_dedup, mixing, quality, simhash, sketches, token_counts,
                           token_files, url_filter, vector_links)
from tickforge.sources.workdir import fresh_dir

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1
MIXTURE_BLOCK_BYTES = 1 << 14
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts.token_counts(table(spark, data_dir, "documents"), word_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the corpus's token files, with a checksum of the ids read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), word_tokenizer(), END_OF_DOCUMENT, path)
    return token_files.read_token_index(spark, path)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encoding_digests(table(spark, data_dir, "documents"), word_tokenizer())


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred before, and how many whole lines went."""
    return line_dedup.dedup_lines(table(spark, data_dir, "documents"), removed="lines_removed")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture that holds sources at the square root of their size."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mixing.mixed(docs, F.col("n_bytes"), MIXTURE_BLOCK_BYTES).select("row.*", "mix_slot", "mix_at")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id of its near-duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), words=3, max_bits=3)


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's containment fingerprint, compared with an edited copy's and the next document's."""
    return sketches.compare_with_edited(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates by cosine and the smallest vec_id that links lead to."""
    return vector_links.linked_vectors(table(spark, data_dir, "embeddings"), cosine=0.95)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a model fitted on the labelled ones that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the site rules or else by the words in it."""
    return url_filter.judge(table(spark, data_dir, "pages").select("page_id", "url"),
                            table(spark, data_dir, "documents").select("text"), SITE_RULES)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where a benchmark leaked into the corpus."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, for phrase lists and boilerplate reviews."""
    return collocations.collocations(table(spark, data_dir, "documents"))
