import os

from pyspark.sql import functions as F

from fleetscope.llm import jobs, quality


def test_odd_rows_get_scores(spark):
    rows = [(i, ("good plain words in a row " if i % 2 else "!! $$$ JUNK *** ||| %%% ") * 5, i % 2) for i in range(200)] + [(900, None, 1), (901, "x", None)]
    model = quality.learn_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    df = spark.createDataFrame([(1, "plain words in a row"), (2, "*** ||| JUNK $$$"), (3, None), (4, ""), (5, "words " * 50000)], "doc_id long, text string").withColumn("score", F.lit("old"))
    got = {r.doc_id: r.score for r in quality.score_quality(df, model).collect()}
    assert got[1] > 0.7 > 0.3 > got[2] and all(0 <= x <= 1 for x in got.values()) and got[3] == got[4]
    none = quality.learn_quality(spark.createDataFrame([], "doc_id long, text string, quality int"))
    assert {r.score for r in quality.score_quality(df, none).collect()} == {0.5}


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = jobs.text_quality(spark, folder).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.9
