import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.llm import bpe
from fleetscope.llm.jobs import vocabulary_path

RANKS = bpe.read_ranks(vocabulary_path())
ENCODER = bpe.Encoder(RANKS)
LIBRARY = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=RANKS, special_tokens={})


def ids(text):
    return np.frombuffer(ENCODER.encode([text])[0], "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("ab eE  \n\x1c'sßœ日🙂1²_!\x85"), st.characters(codec="utf-8")), max_size=60))
def test_encoding_matches_the_library(text):
    assert ids(text) == LIBRARY.encode_ordinary(text)


def test_long_pieces_match_the_library():
    for text in ("ab" * 2000, "x" * 5000, " " * 3000 + "a", "é" * 700):
        assert ids(text) == LIBRARY.encode_ordinary(text)


def test_round_trip_of_odd_rows(spark):
    rows = [(1, "Plain words, 12 of them.", "x"), (2, None, "y"), (3, "", None), (4, "tab\tand\r\nlines  ", "x"), (4, "日本語 🙂", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    back = bpe.decode(bpe.encode(df, vocabulary_path()), vocabulary_path())
    assert back.columns == ["doc_id", "text", "token_ids", "decoded"]
    got = [(r.doc_id, bytes(r.decoded)) for r in back.collect()]
    assert sorted(got) == sorted((i, (t or "").encode()) for i, t, _ in rows)
    assert bpe.encode(df.limit(0), vocabulary_path()).count() == 0
