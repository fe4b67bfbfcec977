import os

from pyspark.sql import functions as F

from fleetscope.llm import jobs, language

TEXTS = {"en": "the cat and the dog were with that other thing which was there then",
         "de": "der hund und die katze waren nicht mit dem anderen ding das dort war",
         "ru": "кошка и собака были там вместе с другой вещью"}


def profiles(spark):
    rows = [(i, TEXTS[x] + " " + TEXTS[x][::1], x) for i, x in enumerate(["en", "de", "ru"] * 4)] + [(90, None, "en"), (91, "text", None)]
    return language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_labels_spans_and_odd_rows(spark):
    mixed = TEXTS["en"] + ". " + TEXTS["de"]
    rows = [(1, TEXTS["en"]), (2, TEXTS["ru"] + " dog"), (3, mixed), (4, None), (5, ""), (6, "123 !?"), (7, "日本語"), (8, "the " * 30000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("old"))
    out = {r.doc_id: r for r in language.identify(df, profiles(spark)).collect()}
    assert [out[i].lang_pred for i in (1, 2, 4, 5, 6, 8)] == ["en", "ru", "und", "und", "und", "en"]
    assert [s.lang for s in out[3].lang_spans] == ["en", "de"] and abs(out[3].lang_spans[1].start - len(TEXTS["en"]) - 2) < 5
    assert out[7].lang_pred in TEXTS and out[7].lang_score == 0 and out[7].lang_spans[0].lang == "und"


def test_viterbi_finds_the_best_path():
    import itertools

    import numpy as np
    random = np.random.default_rng(3)
    labeller = language.Labeller(language.Profiles(["a", "b", "c"], {}, np.zeros((1, 3)), {}), 1.5)
    labeller.table = random.normal(size=(40, 3))
    ids = [random.integers(0, 40, n) for n in (7, 5, 5, 1, 0)]
    value = lambda word_ids, path: sum(labeller.table[w, k] for w, k in zip(word_ids, path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for word_ids, path in zip(ids, labeller.viterbi(ids)):
        best = max(value(word_ids, p) for p in itertools.product(range(3), repeat=len(word_ids)))
        assert abs(value(word_ids, path) - best) < 1e-9


def test_without_labelled_rows_nothing_is_determined(spark):
    none = language.learn_profiles(spark.createDataFrame([], "doc_id long, text string, lang string"))
    df = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert language.identify(df, none).first().lang_pred == "und"


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = jobs.language_id(spark, folder).where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
