"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidate edges.

1. Each document becomes its set of distinct five-word shingles.  Documents with equal sets form one class at
   once, so thousands of exact copies cost one row from here on.
2. One hash pass fills ``BINS`` bins with the smallest hash each; an empty bin copies the first filled bin in
   an order of its own ("optimal densification"), so short documents keep independent bins.
3. ``ROWS`` bins make one band.  Two classes with similarity 0.75 share none of the ``BANDS`` bands about
   twice in 100,000 times.
4. Each bucket proposes edges to a few hubs only, never all its pairs.  Full sets confirm them.  Buckets whose
   members are still in different components afterwards compare the outsiders with the other members, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.components import connected_components
from valuelens.llm.tables import possibly_in, read, stored
from valuelens.llm.words import mix, sequence, shingle_set, slices, word_hashes

ROWS, BANDS = 5, 40
BINS = ROWS * BANDS
MIN_SIMILARITY_PERCENT = 75
#: Shingles per block of documents compared at once, about; each document counts as this many more.
BLOCK_SHINGLES, ROW_COST = 1 << 19, 256
#: Shingles that one matrix product covers.
COLUMNS = 4096

_FILL_ORDER = np.argsort(sequence(BINS * BINS, 23).reshape(BINS, BINS), axis=1)
_BAND = sequence(BINS, 29).reshape(BANDS, ROWS)
_BAND_SEED = sequence(BANDS, 31)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified bins of a non-empty sorted shingle set."""
    bins = (shingles & np.uint64(0xFFFFFFFF)) * np.uint64(BINS) >> np.uint64(32)
    out, filled = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    out[bins[::-1]] = shingles[::-1]  # written from the largest to the smallest: the smallest stays
    filled[bins] = True
    empty = np.flatnonzero(~filled)
    for tries in (16, BINS):  # most bins find a filled one early in their order
        choices = _FILL_ORDER[empty, :tries]
        hit = filled[choices]
        found = hit.any(axis=1)
        out[empty[found]] = out[choices[found, hit[found].argmax(axis=1)]]
        empty = empty[~found]
        if not len(empty):
            break
    return out


def band_keys(bins: np.ndarray) -> np.ndarray:
    return mix((bins.reshape(BANDS, ROWS) * _BAND).sum(axis=1, dtype=np.uint64) + _BAND_SEED)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, at = word_hashes(batch.column(1))
        n, low, high, bands = [], [], [], []
        for a, b in zip(at[:-1], at[1:]):
            s = shingle_set(words[a:b])
            n.append(len(s))
            low.append(s.sum(dtype=np.uint64))
            high.append(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            bands.append(band_keys(signature(s)).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(low, np.uint64).view(np.int64)),
             pa.array(np.array(high, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_low", "set_high", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, at = word_hashes(batch.column(1))
        sets = [shingle_set(words[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64())), batch.column(2)], names=["node", "shingles", "hub"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (node, hub) whose full shingle sets are similar enough, as (a, b).

    The sets of the many nodes go to their few hubs, whose own sets travel once for all partners.
    """
    of_node = pairs.join(sets.select("node", F.col("shingles").alias("of_a")), "node")
    both = of_node.join(sets.where("hub").select(F.col("node").alias("hub"), F.col("shingles").alias("of_b")), "hub")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (both.select(F.col("node").alias("a"), F.col("hub").alias("b"), shared.alias("shared"), (F.size("of_a") + F.size("of_b") - shared).alias("either"))
            .where(F.col("shared") * 100 >= F.col("either") * MIN_SIMILARITY_PERCENT).select("a", "b"))


def _shared_counts(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """How many values each list of ``a`` shares with each of ``b``; values are distinct within a list."""
    common = np.intersect1d(a.flatten(), b.flatten())
    total = np.zeros((len(a), len(b)), dtype=np.float32)
    sides = []
    for lists in (a, b):
        values, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        column = np.searchsorted(common, values)
        known = np.flatnonzero(common[np.minimum(column, len(common) - 1)] == values) if len(common) else column[:0]
        sides.append((row[known], column[known]))
    for low in range(0, len(common), COLUMNS):
        parts = []
        for lists, (row, column) in zip((a, b), sides):
            here = (column >= low) & (column < low + COLUMNS)
            part = np.zeros((len(lists), min(COLUMNS, len(common) - low)), dtype=np.float32)
            part[row[here], column[here] - low] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def _compare(outsiders: pa.Table, members: pa.Table) -> pa.Table:
    """One link from each outsider to each other component that it is similar to a member of."""
    if not outsiders.num_rows or not members.num_rows:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    x, y = (t["shingles"].combine_chunks() for t in (outsiders, members))
    shared = _shared_counts(x, y)
    either = x.value_lengths().to_numpy()[:, None] + y.value_lengths().to_numpy() - shared
    of_x, of_y = outsiders["component"].to_numpy(), members["component"].to_numpy()
    q, m = np.nonzero((shared * 100 >= either * MIN_SIMILARITY_PERCENT) & (of_x[:, None] != of_y))
    _, one = np.unique(np.stack((q, of_y[m])), axis=1, return_index=True)
    return pa.table({"a": outsiders["node"].to_numpy()[q[one]], "b": members["node"].to_numpy()[m[one]]})


def _across(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the components of each bucket in ``members`` (bucket, node, component, main).

    Members outside a bucket's main component meet all its members, block by block of bounded size; a task
    counts what their sets share as matrix products and reports links only, so no table of pairs arises.
    """
    sized = members.join(sets, "node")
    blocks = (members.join(sets.select("node", F.size("shingles").alias("n")), "node").groupBy("bucket")
              .agg(F.ceil(F.sum(F.col("n") + ROW_COST) / BLOCK_SHINGLES).alias("blocks")))
    sized = sized.join(stored(blocks), "bucket").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    key = ["bucket", "part", "block"]
    columns = [F.col(name).alias(name) for name in (*key, "node", "component", "shingles")]  # each side has columns of its own
    outsiders = sized.where("component <> main").withColumn("part", F.col("own")).withColumn("block", every).select(columns)
    others = sized.withColumn("block", F.col("own")).withColumn("part", every).select(columns)
    return outsiders.groupBy(key).cogroup(others.groupBy(key)).applyInArrow(_compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``documents`` (doc_id, text, ...).

    Documents without words (null, empty or blank text) are linked with nothing.  Rows that share a doc_id
    count as linked.  A row without doc_id is left alone: its component_id is null and it is kept.
    """
    docs = documents.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("set_low", "set_high", "n_shingles").agg(F.min("doc_id").alias("node"))
    # a class is looked up by its smallest document, whose bands stand for all
    buckets = (usable.join(classes.select("set_low", "set_high", F.col("node").alias("doc_id")),
                           ["set_low", "set_high", "doc_id"])
               .select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket")).distinct())
    hubs = buckets.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last"),
        F.min(F.struct(F.xxhash64("node"), "node")).getField("node").alias("any")).where("first < last")
    shared = stored(buckets.join(hubs, "bucket"))

    # the member that meets most others over all buckets is often what the others were copied from
    sizes = shared.groupBy("bucket").agg(F.count("*").alias("size"))
    met = shared.select("bucket", "node").join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("met"))
    central = (shared.select("bucket", "node").join(met, "node").groupBy("bucket")
               .agg(F.max(F.struct("met", "node")).getField("node").alias("central")))

    hub = F.array("first", "last", "any", "central")
    place = F.array_position(hub, F.col("node")).cast("int")  # a hub meets the hubs before it only, so no pair comes twice
    pairs = stored(shared.join(central, "bucket").select("node", F.explode(F.when(place == 0, hub).otherwise(F.slice(hub, F.lit(1), F.greatest(place - 1, F.lit(0))))).alias("hub"))
                   .where("node <> hub").distinct())
    compared = stored(pairs.select("node", F.lit(False).alias("hub")).union(pairs.select("hub", F.lit(True)))
                      .groupBy(F.col("node").alias("doc_id")).agg(F.max("hub").alias("hub")))
    sets = stored(possibly_in(docs, compared, "doc_id").join(compared, "doc_id").select("doc_id", "text", "hub")
                  .mapInArrow(_sets, "node long, shingles array<long>, hub boolean"))
    links = stored(_confirmed(pairs, sets))
    component = connected_components(links)

    labelled = (shared.select("bucket", "node").join(component, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    # the first and the last member have met all others, so buckets of three have no pair left; of buckets with the same
    # members, one is enough
    marks = [F.xxhash64("node"), F.xxhash64("node", F.lit(1))]
    split = (labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"), *(F.bit_xor(m).alias(f"m{i}") for i, m in enumerate(marks)))
             .groupBy("bucket").agg(F.max(F.struct("n", "component")).getField("component").alias("main"), F.count("*").alias("parts"),
                                    F.sum("n").alias("size"), F.bit_xor("m0").alias("m0"), F.bit_xor("m1").alias("m1"))
             .where("parts > 1 and size > 3")
             .groupBy("size", "m0", "m1").agg(F.min("bucket").alias("bucket"), F.first("main").alias("main")))
    members = stored(labelled.join(split.select("bucket", "main"), "bucket"))
    more = stored(_across(members, sets))
    if not more.isEmpty():
        component = connected_components(links.union(more))

    reach = classes.join(component, "node", "left").select(
        "set_low", "set_high", F.coalesce("component", "node").alias("component_id"))
    return (signed.join(reach, ["set_low", "set_high"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def deduplicated(documents: DataFrame) -> DataFrame:
    """``documents`` with one document left of each group of near duplicates: the one with the smallest id.

    Of rows that share a doc_id, one stays.  Rows without doc_id all stay.
    """
    dropped = near_duplicates(documents).where(~F.col("kept")).select("doc_id").distinct()
    left = documents.join(dropped, "doc_id", "left_anti")
    repeated = stored(documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1"))
    others = [c for c in documents.columns if c != "doc_id"]
    one = (possibly_in(left, repeated, "doc_id").where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row"))
           .select("doc_id", "row.*").select(documents.columns))
    return possibly_in(left, repeated, "doc_id", inside=False).union(one).union(possibly_in(left, repeated, "doc_id").where("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(read(spark, data_dir, "documents"))
