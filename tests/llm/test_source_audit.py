import random
import re
from collections import Counter, defaultdict

import pytest

from fleetscope.llm import source_audit

COLUMNS = "doc_id long, text string, lang string, source string, part string"


def audit_by_loops(rows, least=10, top=10):
    """The same audit over dense counts, one term and one pair at a time."""
    groups, held, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
        langs[lang or ""].add(source or "")
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        counts = {s: {t: groups[lang, s][t] for t in kept} for s in sources}
        counts[None] = {t: sum(counts[s][t] for s in sources) for t in kept}
        p = {s: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()} for s, c in counts.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(p[s][t], p[None][t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("blocks", [1, 4])
def test_audit_matches_dense_loops(spark, monkeypatch, blocks):
    monkeypatch.setattr(source_audit, "vocabulary_size", lambda *_: (blocks - 1) * source_audit.TERMS_AT_ONCE)
    rnd = random.Random(5)
    words = ["Été", "été", "İx", "don't", "the", "THE", "a", "b2c", "ß", "日本", "zz", *[f"{a}{b}" for a in "abcdefgh" for b in "xyzw"]]
    rows = [(i, " ".join(rnd.choices(words, weights=[1 + (j * i) % 5 for j in range(len(words))], k=rnd.randint(0, 40))), rnd.choice(["en", "fr"]),
             rnd.choice(["web", "web", "books", "é", None]), "x") for i in range(300)]
    rows += [(900, None, None, None, None), (901, "one two", None, "a", None), (902, "", "de", "only", None), (903, "none kept", "en", "late", None)]
    rows += rows[:20]
    got = [tuple(r) for r in source_audit.audit_sources(spark.createDataFrame(rows, COLUMNS)).collect()]
    assert len(got) == len(set(got)) and set(got) == audit_by_loops(rows)


def test_vocabulary_size_is_near_the_number_of_kept_terms(spark):
    rows = [(d, " ".join(f"{a}{b}{c}" for a in "abcdefghijklm" for b in "nopqrstuvwxyz" for c in "aeiouyxzkwq"), "en", "s", None) for d in range(12)]
    documents = source_audit.document_terms(spark.createDataFrame(rows + [(99, "rare", "en", "s", None)], COLUMNS))
    assert 900 < source_audit.vocabulary_size(documents, 10) < 2900
    assert source_audit.vocabulary_size(documents, 13) == 0


def test_small_and_empty_tables(spark):
    rows = [(i, "word", "en", s, None) for i, s in enumerate("ab")]
    df = spark.createDataFrame(rows, COLUMNS)
    assert {tuple(r) for r in source_audit.audit_sources(df).collect()} == audit_by_loops(rows) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert source_audit.audit_sources(df.limit(0)).count() == 0
