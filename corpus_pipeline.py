"""From raw documents to token ids: drop poor texts, repeated passages and near-duplicates, mix sources, encode.

Each stage is a function of (spark, docs, data_dir) that returns the documents for the next one; the last returns
their encodings. `run` writes each stage's result to the shared checkpoint folder and reads it again, so a stage is
not repeated when executors are lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import bpe, line_dedup, mixing, quality, simhash
from tickforge.llm.queries import MIXTURE_BLOCK_BYTES, table, word_tokenizer
from tickforge.sources.workdir import fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.GOOD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of three or more lines, or of over 50 words, that occurred before."""
    return line_dedup.dedup_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that holds sources at the square root of their size."""
    mixed = mixing.mixed(docs, F.octet_length("text"), MIXTURE_BLOCK_BYTES)
    return mixed.orderBy("mix_slot", "mix_at").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, the text they decode to, and its `place`: sorted by it, they are in the order written.

    `docs` must be read from files, which Spark reads in any order. A file's number is compared as a number, because
    names with more digits than others do not sort by it; its name tells files apart that one task wrote.
    """
    name = F.col("_metadata.file_name")
    place = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long").alias("part"), name.alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return bpe.encode_documents(docs.withColumn("place", place), word_tokenizer(), "place")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `data_dir`."""
    docs, folder = table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
