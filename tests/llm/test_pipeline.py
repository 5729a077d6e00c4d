"""The corpus pipeline, step by step, on small made-up documents with clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

GOOD = "the river runs past the old stone house and the children walk along it to school every morning number {}"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, COLUMNS)
    return made.withColumns({"_id": F.lit(1), "row": F.lit("r"), "id": F.lit(2), "key": F.lit(3), "a.b": F.lit(4), "copies": F.lit(9)})


@pytest.mark.parametrize("name,step", pipeline.STAGES)
def test_steps_keep_columns_and_take_odd_rows(spark, name, step):
    docs = documents(spark, [GOOD.format(1), None, "", " \n ", GOOD.format(1), "short", "x" * 3000])
    got = step(spark, docs, "")
    assert name == "tokens" or got.columns == docs.columns
    assert got.count() > 0 and step(spark, docs.limit(0), "").count() == 0


def test_language_step_rejects_unlearned_scripts(spark):
    docs = documents(spark, [*(GOOD.format(i) for i in range(30)), "το ποτάμι κυλάει δίπλα στο παλιό σπίτι", "12 34", None, "river και"]).withColumn("lang", F.when(F.col("doc_id") < 30, "en"))
    kept = {r["doc_id"] for r in pipeline.in_a_known_language(spark, docs, "").collect()}
    assert kept == {*range(30), 33}


def test_whole_pipeline_reads_documents_and_returns_tokens(spark, tmp_path):
    documents(spark, [*(f"{GOOD.format(i)} {i * 7} {i * i} and so on until {i}" for i in range(20)), None, "", "κείμενο"]).write.parquet(f"{tmp_path}/documents.parquet")
    got = pipeline.run(spark, str(tmp_path)).collect()
    assert got and all(r["exact"] and r["n_tokens"] > 0 for r in got)
