"""Find credentials in texts by pattern and by sliding-window entropy, and mask them.

Patterns find assigned passwords and keys, access keys and long hexadecimal strings.  Beside
them, every long unbroken string is split into runs of one character class, and a window slides
over each run.  The window's Shannon entropy is kept up to date from two changed counts a step;
windows above the class's threshold are merged into one span.  An allow-list drops spans that are
known to be harmless.  Spans are in code points, with an exclusive end.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.common import with_columns

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
STRINGS = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds that patterns find, in the order that ties in start are listed.
PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """A character class, the window that slides over its runs and the entropy that gives a secret away.

    ``needs`` holds patterns that a span must match, to tell keys from long plain words.  A span reads
    as words, and is no key, if vowels are more than ``most_vowels`` of its letters."""

    kind: str
    run: re.Pattern
    window: int
    bits: float
    needs: tuple[re.Pattern, ...]
    most_vowels: float = 1.0

    def is_key(self, value: str, start: int, end: int) -> bool:
        if not all(p.search(value, start, end) for p in self.needs):
            return False
        if self.most_vowels >= 1:
            return True
        part = value[start:end].lower()
        return sum(map(part.count, "aeiou")) <= self.most_vowels * sum(map(str.isalpha, part))


CLASSES = (
    CharacterClass("entropy_hex", re.compile(r"[0-9a-fA-F]{24,}"), 24, 3.0, (re.compile("[0-9]"), re.compile("[a-fA-F]"))),
    CharacterClass("entropy_base64", re.compile(r"[A-Za-z0-9+/=_-]{20,}"), 20, 3.8,
                   (re.compile("[0-9]"), re.compile("[A-Z]"), re.compile("[a-z]"))),
    # In one letter case, names with a number in them have like entropy: keys have digits in several places and few vowels.
    CharacterClass("entropy_small", re.compile(r"[a-z0-9]{20,}"), 20, 3.4, (re.compile("[0-9][a-z]+[0-9]"),), 0.36),
    CharacterClass("entropy_capitals", re.compile(r"[A-Z0-9]{20,}"), 20, 3.3, (re.compile("[0-9][A-Z]+[0-9]"),), 0.36),
)

#: Strings of high entropy that are no secrets: UUIDs and documented sample keys.
ALLOWED = (r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r"(?i)example|sample|placeholder")


def entropy_spans(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Merged spans of the windows of ``text`` whose Shannon entropy is at least ``bits``.

    Entropy is log2(window) - sum(c * log2(c)) / window over the counts c; a step changes two counts.
    """
    cost = [0.0, *(c * log2(c) for c in range(1, window + 2))]
    most = (log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        total += cost[c + 1] - cost[c]
        counts[char] = c + 1
        if i >= window:
            gone = text[i - window]
            c = counts[gone]
            total += cost[c - 1] - cost[c]
            counts[gone] = c - 1
        if i >= window - 1 and total <= most:
            start = i - window + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


class Spans:
    """Disjoint spans, added from left to right."""

    def __init__(self, spans=()):
        self.starts, self.ends = [], []
        for span in spans:
            self.add(*span)

    def add(self, start: int, end: int) -> None:
        self.starts.append(start)
        self.ends.append(end)

    def cover(self, start: int, end: int) -> bool:
        """Whether one of the spans holds all of this one."""
        i = bisect_right(self.starts, start) - 1
        return i >= 0 and self.ends[i] >= end

    def touch(self, start: int, end: int) -> bool:
        """Whether one of the spans shares a character with this one."""
        i = bisect_right(self.ends, start)
        return i < len(self.starts) and self.starts[i] < end


def find(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end), by start and then by kind."""
    if not text:
        return []
    found = {kind: Spans() for kind in (*PATTERN_KINDS, *(c.kind for c in CLASSES))}
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found["assign"] = Spans(m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 8)
    extra = []
    for string in STRINGS.finditer(text):
        value, at = string[0], string.start()
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            for m in pattern.finditer(value):
                found[kind].add(at + m.start(), at + m.end())
        if value.isalpha() or len(value) < 20:
            continue
        harmless = Spans(m.span() for m in allowed.finditer(value))
        for c in CLASSES:
            for run in c.run.finditer(value):
                for a, b in entropy_spans(run[0], c.window, c.bits):
                    a, b = a + run.start(), b + run.start()
                    if c.is_key(value, a, b) and not harmless.touch(a, b):
                        extra.append((c.kind, at + a, at + b))
    for kind, a, b in extra:
        if not any(spans.cover(a, b) for spans in found.values()):
            found[kind].add(a, b)
    order = {kind: i for i, kind in enumerate(found)}
    return sorted(((kind, *span) for kind, spans in found.items() for span in zip(spans.starts, spans.ends)), key=lambda s: (s[1], order[s[0]], s[2]))


SPAN = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                 T.StructField("end", T.IntegerType())]))


def allow_list(patterns: tuple[str, ...]) -> re.Pattern:
    """One pattern that matches wherever any of ``patterns`` does, in either case."""
    return re.compile("|".join(f"(?:{p.removeprefix('(?i)')})" for p in patterns) or r"(?!)", re.IGNORECASE)


def find_secrets(df: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED, spans: str = "secrets") -> DataFrame:
    """Append an array of (kind, start, end) for each secret in ``text``.

    Null and empty texts have none.  ``allowed`` suppresses entropy spans that touch a match of one
    of its patterns; what the credential patterns find always stays.
    """
    listed = allow_list(allowed)

    def run(texts):
        return [[[{"kind": k, "start": a, "end": b} for k, a, b in find(x, listed)] for x in texts]]

    return with_columns(df, text, run, [T.StructField(spans, SPAN)])


def mask_secrets(df: DataFrame, text: str = "text", mask: str = "[secret]", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Replace every secret in ``text`` by ``mask``, whole overlapping spans at once.

    Texts without secrets and all other columns stay as they are.
    """
    listed = allow_list(allowed)

    def clean(value):
        out, at = [], 0
        for _, start, end in find(value, listed):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]]) if out else value

    return with_columns(df, text, lambda texts: [[clean(x) for x in texts]], [df.schema[text]]).select(*df.columns)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: matches of each pattern, a hash of their spans, and all spans as text."""
    found = find_secrets(df.select(id_column, text), text)
    kind_count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select(id_column, *[kind_count(k).alias(f"n_{k}") for k in PATTERN_KINDS],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
