from pyspark.sql import functions as F

import corpus_pipeline


def test_encodings_sort_as_the_mixture(spark, tmp_path):
    sizes = [1, 400, 3, 900, 50]  # Spark reads large files first
    rows = [(7 * i % 5000, f"text {i} " * size, f"source {i % 3}") for i, size in enumerate(s for s in sizes for _ in range(s))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    expected = [r.doc_id for r in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 100).parquet(str(tmp_path / "mixed"))
    found = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert [r.doc_id for r in found.orderBy("place").collect()] == expected
    assert found.select(F.count_distinct("place")).first()[0] == len(rows)


def test_all_stages_with_odd_documents(spark, tmp_path, data_root):
    tables = f"{data_root}/sf0.001"
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long"))
    some = docs.where("text is not null").orderBy(F.desc("n_chars")).first()
    odd = [(10_001, None, None, None, None), (10_002, "", "en", "web", 0), (10_003, some.text, "en", None, 1), (10_003, some.text, "en", None, 1)]
    docs.union(spark.createDataFrame(odd, columns)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{tables}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in found]
    assert len(ids) == len(set(ids)) > 50
    assert not {10_003} & set(ids)  # copies of an earlier document
    assert len({r.place for r in found}) == len(found)
