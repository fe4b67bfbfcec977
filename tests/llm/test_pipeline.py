import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    clean = [f"the {w} and the other {w} were there with that thing in the {w} house number {i}" for i, w in enumerate("cat dog sun tree boat lamp road bird".split())]
    # made-up credential for the test
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(clean)] + [
        (20, clean[0], "en", "s0", 1), (21, None, "en", "s0", None), (22, "12 34", None, None, 5), (23, "now the password=abcdefgh1 was in the text of that page", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "").checkpoint()
        assert kept.schema.names == docs.schema.names
        if name == "secrets":
            assert {r.doc_id: r.text for r in kept.collect()} == {**dict(enumerate(clean)), 23: "now the [secret] was in the text of that page"}
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert tokens.count() == kept.count() and tokens.where("n_tokens = 0").count() == 0


def test_texts_in_several_known_languages_stay(spark):
    parts = {"en": "the weather was rather good and they walked through the house ", "ru": "погода была хорошая и они гуляли вокруг старого дома ", "el": "ο καιρός ήταν καλός και περπατούσαν γύρω από το σπίτι "}
    rows = [(i, text, lang) for lang, text in parts.items() for i in range(40)]
    rows = [(i, text, lang) for i, (_, text, lang) in enumerate(rows)] + [(500, "".join(parts.values()), None), (501, "the 今日は天気がとても良いので散歩に行きました", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(120), 500}
