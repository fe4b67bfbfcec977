from collections import Counter
from math import log

import pytest

from fleetscope.llm import ngram_model


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_direct_counts(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "BLOCK_WORDS", 40)
    rows = [(i, " ".join("the cat sat on the mat and the dog ran".split()[i % 4:] + [f"w{i % 5}"])) for i in range(60)] + [(70, None), (71, " "), (72, "The"), (72, "rare")]
    texts = [(i, (t or "").lower().split()) for i, t in rows]
    counts = Counter(tuple(w[j - n:j]) for _, w in texts for j in range(1, len(w) + 1) for n in range(1, order + 1) if j >= n)
    total = sum(len(w) for _, w in texts)

    def score(gram):
        if len(gram) == 1:
            return log(counts[gram] / total)
        return log(counts[gram] / counts[gram[:-1]]) if counts[gram] >= 2 else log(0.4) + score(gram[1:])
    expected = sorted((i, len(w), round(sum(score(tuple(w[max(0, j - order):j])) for j in range(1, len(w) + 1)), 6)) for i, w in texts)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int")
    assert sorted((r.doc_id, r.n_words, round(r.log_score, 6)) for r in ngram_model.score_texts(df, order=order).collect()) == expected
    assert ngram_model.score_texts(df.limit(0)).count() == 0


def test_common_pairs_in_a_senseless_order_score_lower(spark):
    texts = ["warm fresh bread"] * 10 + ["cold fresh water"] * 10 + ["warm fresh water"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.log_score for r in ngram_model.score_texts(df).collect()}
    assert scores[20] < scores[0] - 1
