"""How far the sources of each language differ in the words they use.

Spark's CountVectorizer turns every document into an exact sparse vector of term counts over the terms
that enough documents of its language hold.  Vectors are summed for each source, and sources are
compared by their smoothed shares of every kept term, in whole numbers throughout.  The comparison of
two sources visits only terms that one of them uses: all others add the same amount each.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.common import slices
from fleetscope.session import scratch_path

#: Terms are runs of ASCII letters, made small, and of all characters beyond ASCII; any other byte ends a term.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Stands between language and term; no term holds it.
MARK = b"\x00"
#: Largest vocabulary size that CountVectorizer takes: no kept term is left out.
ALL_TERMS = 2**31 - 1
#: Kept terms counted in one go; the driver and every task hold them.
TERMS_AT_ONCE = 1 << 20
#: Shares are whole numbers of billionths, and every term counts as seen this often more than it was.
SCALE, PRIOR = 1_000_000_000, 2


def marked_terms(text: str | None, mark: bytes) -> tuple[bytes, list[int]]:
    """A text's terms in order, each behind ``mark``, in one piece, and the length of each."""
    words = (text or "").encode().translate(LETTERS).split()
    return mark.join([b"", *words]), [len(mark) + len(w) for w in words]


def document_terms(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, terms): each document's terms in order, marked with its language; nulls become empty."""
    named = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                found = [marked_terms(t, lang.encode() + MARK) for t, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True)]
                ends = np.cumsum([0, *(n for _, lengths in found for n in lengths)], dtype=np.int32)
                terms = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(b"".join(data for data, _ in found)))
                rows = np.cumsum([0, *(len(lengths) for _, lengths in found)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch["lang"], batch["source"], pa.ListArray.from_arrays(rows, terms)], names=["lang", "source", "terms"])

    return named.mapInArrow(run, "lang string, source string, terms array<string>")


def vocabulary_size(documents: DataFrame, least_documents: int, share: int = 64) -> int:
    """About how many terms are kept, from one in ``share`` of all terms, drawn by hash."""
    drawn = F.array_distinct(F.filter("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(share)) == 0))
    kept = documents.select(F.explode(drawn).alias("term")).groupBy("term").agg(F.count("*").alias("documents")).where(F.col("documents") >= least_documents)
    return kept.count() * share


def source_counts(documents: DataFrame, least_documents: int = 10) -> tuple[DataFrame, DataFrame]:
    """Occurrences of every kept term in every group, (group, place, n) with n above 0, and the terms, (place, lang, term).

    A language keeps the terms that at least ``least_documents`` of its documents hold.  Terms carry
    their language, so one fit counts documents for each language apart.  The vocabulary is fitted in
    blocks by hash when more than ``TERMS_AT_ONCE`` terms are kept.
    """
    spark = documents.sparkSession
    seen = documents.agg(F.count("*").alias("documents")).first().documents
    blocks = vocabulary_size(documents, least_documents) // TERMS_AT_ONCE + 1 if seen >= least_documents else 0
    counts = [spark.createDataFrame([], "group long, place long, n long")]
    kept = [spark.createDataFrame([], "place long, lang string, term string")]
    for block in range(blocks):
        terms = F.filter("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(blocks)) == block) if blocks > 1 else F.col("terms")
        # the empty term is in every document, so that there is always a vocabulary to fit
        words = documents.select("group", F.array_append(terms, F.lit("")).alias("terms"))
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(least_documents), vocabSize=ALL_TERMS).fit(words)
        first = block << 32
        named = [(first + i, *t.rsplit(MARK.decode(), 1)) for i, t in enumerate(model.vocabulary) if t]
        kept.append(spark.createDataFrame(named, "place long, lang string, term string"))
        vector = F.unwrap_udt("vector")
        sums = (model.transform(words).select("group", F.inline(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("times"))))
                .where(F.col("index") != model.vocabulary.index("")).groupBy("group", "index").agg(F.sum(F.col("times").cast("long")).alias("n")))
        counts.append(sums.select("group", (F.col("index") + F.lit(first)).alias("place"), "n"))
    return reduce(DataFrame.unionByName, counts), reduce(DataFrame.unionByName, kept)


def share(n: str, total: str = "total", terms: str = "terms") -> Column:
    """Smoothed share of a term that occurs ``n`` times: 1 + SCALE * (n + PRIOR) / (total + PRIOR * terms), rounded down."""
    return F.expr(f"1 + (cast({n} + {PRIOR} as decimal(27,0)) * {SCALE}BD) div (cast({total} as decimal(28,0)) + {PRIOR} * {terms})")


def difference(p: str, q: str) -> Column:
    """What one term adds to the difference of two sources, from its shares in them."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def compare_groups(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Summed difference of every two groups of a language: (one, other, value), with one below other.

    ``groups`` has (group, lang, terms, unused), with the share of a term that the group doesn't use,
    ``counts`` has (group, place, p, unused).  Every term is first counted as if neither group used
    it; then terms that one of them uses, and those that both use, are put right.
    """
    a, b = groups.alias("a"), groups.alias("b")
    pair = lambda x, y: [F.least(f"{x}.group", f"{y}.group").alias("one"), F.greatest(f"{x}.group", f"{y}.group").alias("other")]
    base = (a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.group") < F.col("b.group")))
            .select(*pair("a", "b"), (F.col("a.terms") * difference("a.unused", "b.unused")).alias("v")))
    # a group's terms with equal shares add the same amount to each of its comparisons
    levels = counts.groupBy("group", "p", "unused").agg(F.count("*").alias("times")).join(groups.select("group", "lang"), "group").alias("l")
    single = (levels.join(b, (F.col("l.lang") == F.col("b.lang")) & (F.col("l.group") != F.col("b.group")))
              .select(*pair("l", "b"), (F.col("times") * (difference("l.p", "b.unused") - difference("l.unused", "b.unused"))).alias("v")))
    both = (counts.alias("c").join(counts.alias("d"), (F.col("c.place") == F.col("d.place")) & (F.col("c.group") < F.col("d.group")))
            .select(*pair("c", "d"), (difference("c.p", "d.p") - difference("c.p", "d.unused") - difference("c.unused", "d.p") + difference("c.unused", "d.unused")).alias("v")))
    sums = reduce(DataFrame.unionByName, [x.groupBy("one", "other").agg(F.sum("v").alias("v")) for x in (base, single, both)])
    return sums.groupBy("one", "other").agg(F.sum("v").alias("value"))


def audit_sources(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Ranked differences of every source: (lang, source, part, item, value, rank).

    Part ``pair`` ranks all other sources of the language by how far their words differ.  Part
    ``term`` has the ``top_terms`` terms that a source uses more than its language does.  Equal
    values rank by item.  Null texts, languages and sources count as empty strings, and a language
    with too few documents to keep a term has pairs of value 0 and no terms.  Repeated rows count
    each time.
    """
    spark = df.sparkSession
    terms_path = scratch_path(spark, "document-terms")
    document_terms(df, text, lang, source).write.parquet(terms_path)
    documents = spark.read.parquet(terms_path)
    # a number stands for each source of a language until the end; two sources with one number are an error
    group = F.xxhash64("lang", "source").alias("group")
    once = F.when(F.count("*").over(Window.partitionBy("group")) == 1, F.col("source")).otherwise(F.raise_error(F.lit("two sources share a number")))
    names = documents.select("lang", "source").distinct().select("lang", "source", group).withColumn("source", once).checkpoint()
    counts, vocabulary = source_counts(documents.select(group, "terms"), least_documents)
    counts = counts.checkpoint()
    none = F.lit(0).cast("long")
    groups = (names.join(counts.groupBy("group").agg(F.sum("n").alias("total")), "group", "left")
              .join(vocabulary.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
              .select("group", "lang", "source", F.coalesce("total", none).alias("total"), F.coalesce("terms", none).alias("terms"))
              .withColumn("unused", F.when(F.col("terms") > 0, share("0")).otherwise(1)).checkpoint())
    shared = counts.join(groups.select("group", "total", "terms", "unused"), "group").select("group", "place", "unused", share("n").alias("p")).checkpoint()

    sides = F.array(F.struct(F.col("one").alias("group"), F.col("other").alias("with")), F.struct(F.col("other").alias("group"), F.col("one").alias("with")))
    pairs = (compare_groups(groups, shared).select("value", F.inline(sides)).join(groups.select("group", "lang", "source"), "group")
             .join(names.select(F.col("group").alias("with"), F.col("source").alias("item")), "with"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    usual = (counts.groupBy("place").agg(F.sum("n").alias("n")).join(vocabulary, "place").join(langs, "lang")
             .select("place", F.col("term").alias("item"), share("n").alias("q")))
    more = shared.join(usual, "place").where("p > q").select("group", "item", difference("p", "q").alias("value")).join(names, "group")
    by_value = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [x.select("lang", "source", F.lit(part).alias("part"), "item", "value", by_value.alias("rank")) for part, x in (("pair", pairs), ("term", more))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
