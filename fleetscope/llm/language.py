"""Identify the languages of texts, word by word.

A word's script narrows the languages it can be in.  Character n-grams score the word in each of
them, and a Viterbi pass over the text's words with a penalty for every switch labels spans of one
language.  The profiles are learned from labelled texts with Spark.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.common import hashed_share, with_columns

WORDS = re.compile(r"[^\W\d_]+")
#: First code point of each range and the script that it belongs to.
SCRIPTS = [(0x0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
           (0x600, "arabic"), (0x900, "devanagari"), (0x980, "indic"), (0xE00, "thai"), (0xE80, "other"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
           (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other")]
_STARTS = [start for start, _ in SCRIPTS]
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED = 100_000
UNDETERMINED = "und"


def script_of(word: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def grams(word: str) -> list[str]:
    """Character pairs and triples of a word with its edges marked."""
    w = f"^{word}$"
    return [w[i:i + 2] for i in range(len(w) - 1)] + [w[i:i + 3] for i in range(len(w) - 2)]


@dataclass
class Profiles:
    """What is known of each language: n-gram log probabilities and the scripts it is written in."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray  # a row for each n-gram, a column for each language; the last row is for unseen ones
    scripts: dict[str, list[bool]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   docs_per_language: int = 1000, max_grams: int = 50_000) -> Profiles:
    """Learn profiles from about ``docs_per_language`` whole texts of each language.

    Both parameters bound what the driver gets: the sample is drawn by a hash of ``key``, counted in
    the tasks, and only the ``max_grams`` most frequent n-grams are kept.  Rows with a null text or
    language teach nothing; without any row there is no language to choose.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, text, lang)
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not sizes:
        return Profiles([], {}, np.zeros((1, 0)), {})
    wanted = F.lit(False)
    for language, n in sizes.items():
        wanted = wanted | ((F.col(lang) == language) & hashed_share(key, docs_per_language, n))

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for value, language in zip(batch[text], batch[lang]):
                language = language.as_py()
                for word, n in Counter(WORDS.findall(value.as_py().lower())).items():
                    counts[language, "script " + script_of(word)] += n
                    for gram in grams(word):
                        counts[language, gram] += n
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
                                          pa.array(counts.values(), pa.int64())], names=["lang", "gram", "n"])

    counted = labelled.where(wanted).mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    pivoted = (counted.groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"), F.sum("n").alias("n"))
               .orderBy(F.desc(F.col("gram").startswith("script ")), F.desc("n"), "gram").limit(max_grams).collect())
    languages = sorted(sizes)
    table = np.array([[r["by"].get(x, 0) for x in languages] for r in pivoted], dtype=np.float64).reshape(-1, len(languages))
    is_script = np.array([r["gram"].startswith("script ") for r in pivoted], dtype=bool)
    words = table[is_script].sum(axis=0) + 1
    scripts = {r["gram"][7:]: (row / words >= 0.01).tolist() for r, row in zip(pivoted, table) if r["gram"].startswith("script ")}
    counts = np.vstack([table[~is_script], np.zeros(len(languages))]) + 0.5
    known = [r["gram"] for r in pivoted if not r["gram"].startswith("script ")]
    return Profiles(languages, {g: i for i, g in enumerate(known)}, np.log(counts / counts.sum(axis=0)), scripts)


class Labeller:
    """Labels the words of many texts together; each Python worker has its own."""

    def __init__(self, profiles: Profiles, switch_penalty: float):
        self.profiles, self.penalty = profiles, switch_penalty
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.table = np.zeros((0, len(self.profiles.languages)))

    def learn(self, words: set[str]) -> None:
        """Score words that are new: the mean over their n-grams, as log odds, in languages of their script."""
        new = [w for w in words if w not in self.index]
        if not new:
            return
        p, unseen = self.profiles, len(self.profiles.rows)
        get = p.rows.get
        rows, starts = [], []
        for word in new:
            starts.append(len(rows))
            rows += [get(g, unseen) for g in grams(word.lower())]
        sums = np.add.reduceat(p.scores[rows], starts, axis=0)
        sums -= sums.max(axis=1, keepdims=True)
        none = [False] * len(p.languages)
        allowed = np.array([p.scripts.get(script_of(w), none) if w[0].isalpha() else none for w in new])
        scores = np.where(allowed, np.maximum(sums, -12.0), -40.0)
        scores[~allowed.any(axis=1)] = -40.0
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.table = np.vstack([self.table, scores])

    def label(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each text, the language number of every word (-1: none fits) and the words' lengths."""
        if len(self.index) > REMEMBERED:
            self.clear()
        words = [WORDS.findall(x) if x else [] for x in texts]
        self.learn(set().union(*words))
        ids = [np.fromiter(map(self.index.__getitem__, w), dtype=np.int64, count=len(w)) for w in words]
        sizes = [np.fromiter(map(len, w), dtype=np.int64, count=len(w)) for w in words]
        order = sorted(range(len(ids)), key=lambda i: -len(ids[i]))
        paths = self.viterbi([ids[i] for i in order])
        out: list = [None] * len(ids)
        for i, path in zip(order, paths):
            out[i] = np.where(self.table[ids[i]].max(axis=1, initial=-99.0) <= -40.0, -1, path)
        return out, sizes

    def viterbi(self, ids: list[np.ndarray]) -> list[np.ndarray]:
        """Best language sequences of texts in order of falling length; all advance together."""
        lengths = np.array([len(x) for x in ids], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        flat = np.concatenate([*ids, np.zeros(0, dtype=np.int64)])
        stays = np.ones((len(flat), self.table.shape[1]), dtype=bool)  # else the word before is in the best language
        best_before = np.zeros(len(flat), dtype=np.int16)
        value = np.zeros((len(ids), self.table.shape[1]))
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left").tolist()
        for t, n in enumerate(active):
            at, before = starts[:n] + t, value[:n]
            if t:
                best = before.argmax(axis=1)
                switched = before[np.arange(n), best][:, None] - self.penalty
                stays[at] = before >= switched
                best_before[at] = best
                before = np.maximum(before, switched)
            value[:n] = before + self.table[flat[at]]
        now = value.argmax(axis=1) if value.size else np.zeros(len(ids), dtype=np.int64)
        path = np.zeros(len(flat), dtype=np.int16)
        for t, n in reversed(list(enumerate(active))):
            at = starts[:n] + t
            path[at] = now[:n]
            now[:n] = np.where(stays[at, now[:n]], now[:n], best_before[at])
        return [path[a:a + n] for a, n in zip(starts, lengths)]


def identify(df: DataFrame, profiles: Profiles, text: str = "text", switch_penalty: float = 8.0) -> DataFrame:
    """Append ``lang_pred``, ``lang_score``, ``lang_known`` and ``lang_spans`` to ``df``.

    ``lang_spans`` lists (lang, start, end) in code points of the text, each up to the next; words in a script that no
    language was learned in are ``und`` there.  ``lang_pred`` is the language with the most letters
    and ``lang_score`` its share of them; ``lang_known`` is the share of all learned languages
    together.  Texts that are null or have no letter are ``und`` with score 0; other texts always get a learned language, with score 0 if no word fits one.
    """
    languages = profiles.languages
    made = []

    def run(texts):
        if not languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        if not made:
            made.append(Labeller(profiles, switch_penalty))
        names, scores, shares, spans = [], [], [], []
        for value, path, sizes in zip(texts, *made[0].label(texts)):
            known = path >= 0
            letters = np.bincount(path[known], weights=sizes[known], minlength=len(languages))
            if not (known.any() or any(map(str.isalpha, value or ""))):
                names.append(UNDETERMINED)
                scores.append(0.0)
                shares.append(0.0)
                spans.append([])
                continue
            best = int(letters.argmax())
            names.append(languages[best])
            scores.append(float(letters[best] / sizes.sum()))
            shares.append(float(letters.sum() / sizes.sum()))
            cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist()]
            begins = [m.start() for m in WORDS.finditer(value)] if len(cuts) > 1 else [WORDS.search(value).start()]
            spans.append([{"lang": languages[path[c]] if path[c] >= 0 else UNDETERMINED, "start": begins[c], "end": end}
                          for c, end in zip(cuts, [*(begins[c] for c in cuts[1:]), len(value)])])
        return [names, scores, shares, spans]

    span = T.StructType([T.StructField("lang", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    return with_columns(df, text, run, [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
                                        T.StructField("lang_known", T.DoubleType()), T.StructField("lang_spans", T.ArrayType(span))])
