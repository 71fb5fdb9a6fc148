"""How far the sources of each language differ in their use of words.

Identical texts of a language are collapsed first, keeping how often each source has them, so that every text is cut
into terms once, however often it was copied; its counts are then added once per source, times its copies.

Each source and each language gives every kept term a share in parts per billion, one occurrence being added to all
terms.  The divergence of two sources sums ``(p - q)^2 / q`` over all kept terms.  Most terms are absent from most
sources, and an absent term has the same share everywhere in a source.  So the sum is put together from the terms that
both sources use, from a table of how many terms each source uses how often, and from a constant for the rest.  All
arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.llm.tables import read, stored
from valuelens.llm.terms import LETTERS, runs
from valuelens.llm.words import slices

SHARES = 1_000_000_000
MIN_DOCUMENTS, TOP_TERMS = 3, 200
TERM_BYTES = LETTERS | (np.arange(256) >= 0x80)
#: Pairs of sources that one step of a task compares.
STEP_PAIRS = 1 << 20


def _weighted_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term of texts (lang, text, [(source, copies)])."""
    for batch in slices(batches):
        terms, row = runs(batch.column(1), TERM_BYTES)
        coded = terms.dictionary_encode()
        size = max(1, len(coded.dictionary))
        in_text, uses = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)
        owners = batch.column(2)
        of_text, copies = owners.value_lengths().to_numpy(), owners.flatten().field(1).to_numpy()
        first = np.cumsum(of_text) - of_text
        langs = batch.column(0).dictionary_encode()
        sources = owners.flatten().field(0).dictionary_encode()
        # each text's terms are repeated for each source that has it
        times = of_text[in_text // size]
        entry = np.repeat(np.arange(len(in_text)), times)
        within = np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
        text = in_text[entry] // size
        owner = first[text] + within
        group = langs.indices.to_numpy()[text] * len(sources.dictionary) + sources.indices.to_numpy()[owner]
        key, place = np.unique(group * size + in_text[entry] % size, return_inverse=True)
        count, docs = np.zeros((2, len(key)), dtype=np.int64)
        np.add.at(count, place, copies[owner] * uses[entry])
        np.add.at(docs, place, copies[owner])
        group, term = key // size, key % size
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(group // max(1, len(sources.dictionary)))), sources.dictionary.take(pa.array(group % max(1, len(sources.dictionary)))),
             coded.dictionary.take(pa.array(term)), pa.array(count), pa.array(docs)], names=["lang", "source", "term", "count", "docs"])


def term_counts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences and documents (lang, source, term, count, docs), and all groups (lang, source)."""
    given = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    given = given.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    copies = stored(given.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies")))
    owners = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("owners"))
    texts = given.select("lang", "digest", "text").dropDuplicates(["lang", "digest"]).join(owners, ["lang", "digest"])
    counted = texts.select("lang", "text", "owners").mapInArrow(_weighted_counts, "lang string, source string, term string, count long, docs long")
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return stored(counts), copies.select("lang", "source").distinct()


def _share(count: Column, total: Column, terms: Column) -> Column:
    scaled = ((count + 1).cast("decimal(28,0)") * F.lit(SHARES)).cast("decimal(38,0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(38,0)"))


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of sources, what their common terms add beyond terms that only one of them uses.

    A row holds a term's sources with their share of it and their share of an absent term.  Terms with equally many
    sources are compared together.
    """
    f = lambda p, q: (p - q) * (p - q) // q
    for batch in batches:
        users = batch.column(1)
        names = users.flatten().field(0).dictionary_encode()
        langs = batch.column(0).dictionary_encode()
        code, share, absent = (np.asarray(x) for x in (names.indices, users.flatten().field(1), users.flatten().field(2)))
        width, lang, n = users.value_lengths().to_numpy(), langs.indices.to_numpy().astype(np.int64), len(names.dictionary)
        first = np.cumsum(width) - width
        keys, sums = [], []
        for w in np.unique(width[width > 1]):
            same = np.flatnonzero(width == w)
            for rows in np.array_split(same, -(-len(same) * int(w) ** 2 // STEP_PAIRS)):
                at = first[rows][:, None] + np.arange(w)
                g, p, zero = code[at].astype(np.int64), share[at], absent[at]
                (a, b), (pa_, pb), (za, zb) = ((x[:, :, None], x[:, None, :]) for x in (g, p, zero))
                value = f(pa_, pb) - f(pa_, zb) - f(za, pb) + f(za, zb)
                key = (lang[rows][:, None, None] * n + a) * n + b
                unique, place = np.unique(key[a != b], return_inverse=True)
                total = np.zeros(len(unique), dtype=np.int64)
                np.add.at(total, place, value[a != b])
                keys.append(unique)
                sums.append(total)
        key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        take = lambda column, index: column.dictionary.take(pa.array(index))
        yield pa.RecordBatch.from_arrays(
            [take(langs, key // n // n) if n else pa.array([], pa.string()), take(names, key // max(n, 1) % max(n, 1)), take(names, key % max(n, 1)),
             pa.array(np.concatenate(sums) if sums else key)], names=["lang", "source", "item", "value"])


def source_profiles(documents: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): the divergence of all sources of a language, and their marked terms.

    ``documents`` has doc_id, text, lang and source; nulls count as empty strings and repeated rows count again.
    A language keeps the terms of at least ``MIN_DOCUMENTS`` of its documents.  Part ``pair`` lists each other source
    of the language by divergence from it.  Part ``term`` lists up to ``TOP_TERMS`` terms that the source uses more than
    its language does.  Sources without kept terms are compared all the same; without any kept terms all values are 0.
    """
    counts, groups = term_counts(documents)
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("count").alias("of_lang"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= MIN_DOCUMENTS).drop("docs"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("of_lang").alias("lang_total"))
    used = stored(counts.select("lang", "source", "term", "count").join(kept, ["lang", "term"]))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(groups.join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
                    .fillna(0, ["terms", "lang_total", "total"])
                    .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1))))))
    shares = stored(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", _share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("of_lang"), F.col("lang_total"), F.col("terms")).alias("q")))

    marked = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    pairs = groups.join(other, "lang").where("source <> item")
    constant = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * _distance("absent", "other"), F.lit(0)).alias("value"))
    # terms with equal shares in a source differ from an absent term by the same amount
    alike = stored(shares.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("n")))
    met = alike.join(other, "lang").where("source <> item")
    own = met.select("lang", "source", "item", (F.col("n") * (_distance("p", "other") - _distance("absent", "other"))).alias("value"))
    others = met.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                        (F.col("n") * (_distance("other", "p") - _distance("other", "absent"))).alias("value"))
    common = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "absent")).alias("users"))
              .select("lang", "users").mapInArrow(_common_terms, "lang string, source string, item string, value long"))
    diverging = (constant.union(own).union(others).union(common).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
                 .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (diverging.withColumn("rank", rank)
            .union(marked.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of the whole corpus."""
    return source_profiles(read(spark, data_dir, "documents"))
