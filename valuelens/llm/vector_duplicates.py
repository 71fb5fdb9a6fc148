"""Near-duplicate embeddings through an inverted multi-index.

Unit vectors are cut in two halves, each with a codebook of its own.  The pairs of codewords form a grid of cells;
every vector lives in the cell of its nearest codewords.  A search walks the cells in the order of the summed
distances of both halves.  How many cells it visits is measured: enough to meet the target recall for invented
partners that are only just similar enough, the hardest to find, and against a brute force search of sample queries
over all vectors.  Exact copies always share a cell and don't count.  Cosines in double precision then decide.

Cells are cut into blocks of bounded size, and block pairs are compared as matrix products inside tasks, which
report counts and a spanning set of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.components import connected_components
from valuelens.llm.tables import read, stored

MIN_COSINE = 0.95
#: From here on two vectors are copies.
SAME_COSINE = 1 - 1e-9
#: The codebooks are fitted on a random sample of about so many vectors, or 16 for each codeword if that's more.
SAMPLE_ROWS = 20_000
#: Vectors per cell that the grid aims at, and vectors per block at most, about.
CELL_ROWS, BLOCK_ROWS = 256, 1024
QUERIES, TARGET_RECALL, FIRST_CELLS = 512, 0.98, 8


def unit_rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors padded with zeros to ``width``, and which rows have one (not null, zero or non-finite)."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        if vector.is_valid:
            values = vector.values.to_numpy(zero_copy_only=False)  # null components become NaN
            out[row, :len(values)] = values
    size = np.abs(out).max(axis=1, initial=0)
    good = np.isfinite(size) & (size > 0)
    out = out[good] / size[good, None]  # scaled first, so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True), good


def codebook(points: np.ndarray, size: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    words = points[rng.choice(len(points), size, replace=len(points) < size)].copy()
    for _ in range(rounds):
        near = (np.square(words).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)
        n = np.bincount(near, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, near, points)
        words[n > 0] = sums[n > 0] / n[n > 0, None]
    return words


class Grid:
    def __init__(self, sample: np.ndarray, words: int):
        self.half = sample.shape[1] // 2
        self.books = codebook(sample[:, :self.half], words), codebook(sample[:, self.half:], words)
        self.words = words

    def nearest(self, vectors: np.ndarray, cells: int) -> np.ndarray:
        """Each vector's nearest cells, nearest first.

        The n-th cell in order pairs the i-th and the j-th nearest codeword with (i+1)(j+1) <= n, so only
        those pairs are looked at.
        """
        cells = min(cells, self.words ** 2)
        top, far = [], []
        for part, book in zip((vectors[:, :self.half], vectors[:, self.half:]), self.books):
            distance = np.square(part).sum(axis=1)[:, None] + np.square(book).sum(axis=1) - 2 * part @ book.T
            order = np.argsort(distance, axis=1, kind="stable")[:, :cells]
            top.append(order)
            far.append(np.take_along_axis(distance, order, axis=1))
        i, j = np.array([(i, j) for i in range(min(cells, self.words)) for j in range(min(cells // (i + 1), self.words))]).T
        order = np.argsort(far[0][:, i] + far[1][:, j], axis=1, kind="stable")[:, :cells]
        return np.take_along_axis(top[0][:, i] * self.words + top[1][:, j], order, axis=1)


def _visits_for_hardest(grid: Grid, points: np.ndarray, seed: int = 4) -> int:
    """Cells to visit to find the target share of partners at the lowest cosine that links, one invented for each point."""
    apart = np.random.default_rng(seed).standard_normal(points.shape)
    apart -= (apart * points).sum(axis=1, keepdims=True) * points
    apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12)
    home = grid.nearest(MIN_COSINE * points + (1 - MIN_COSINE ** 2) ** 0.5 * apart, 1)
    cells = FIRST_CELLS
    while True:
        walks = grid.nearest(points, cells)
        recall = np.cumsum((walks == home).mean(axis=0))
        if recall[-1] >= TARGET_RECALL or walks.shape[1] == grid.words ** 2:
            return int(min((recall < TARGET_RECALL).sum() + 1, walks.shape[1]))
        cells *= 4


def _visits_needed(units: DataFrame, grid: Grid, queries: np.ndarray, ids: np.ndarray) -> int:
    """Cells to visit for the target recall, from the place in each query's walk of all different vectors that match it."""
    least = cells = _visits_for_hardest(grid, queries)
    while True:
        walks = grid.nearest(queries, cells)

        def run(batches: Iterator[pa.RecordBatch], walks=walks) -> Iterator[pa.RecordBatch]:
            places = np.zeros((len(queries), walks.shape[1] + 1), dtype=np.int64)
            for batch in batches:
                own, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), queries.shape[1])
                home = grid.nearest(vectors, 1)[:, 0]
                q, v = np.nonzero(((cosine := queries @ vectors.T) >= MIN_COSINE) & (cosine < SAME_COSINE) & (ids[:, None] != own))
                hit = walks[q] == home[v, None]
                np.add.at(places, (q, np.where(hit.any(axis=1), hit.argmax(axis=1), walks.shape[1])), 1)
            q, place = np.nonzero(places)
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(place), pa.array(places[q, place])], names=["q", "place", "n"])

        found = units.mapInArrow(run, "q long, place long, n long").groupBy("q", "place").agg(F.sum("n").alias("n")).toArrow()
        if not found.num_rows:
            return walks.shape[1]
        counts = np.zeros((len(queries), walks.shape[1] + 1))
        counts[found["q"].to_numpy(), found["place"].to_numpy()] = found["n"].to_numpy()
        counts = counts[counts.sum(axis=1) > 0]
        recall = (np.cumsum(counts, axis=1) / counts.sum(axis=1, keepdims=True)).mean(axis=0)[:-1]
        if recall[-1] >= TARGET_RECALL or walks.shape[1] == grid.words ** 2:
            return max(least, int(min((recall < TARGET_RECALL).sum() + 1, walks.shape[1])))
        cells *= 4


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, width)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of blocks: links of each query, and for each linked vector the smallest id it is tied to there."""
    for batch in batches:
        a, b, n = [], [], []
        for row in range(batch.num_rows):
            ids, queries = batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values.to_pylist()
            own, members = batch.column(2)[row].values.to_numpy(), batch.column(3)[row].values.to_pylist()
            x, y = (np.frombuffer(b"".join(v), dtype=np.float64).reshape(len(v), -1) for v in (queries, members))
            linked = (x @ y.T >= MIN_COSINE) & (ids[:, None] != own)
            q, m = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(q):
                continue
            near, of_q, of_m = linked[np.ix_(q, m)], ids[q], own[m]
            most = np.iinfo(np.int64).max
            while True:
                new_q = np.minimum(of_q, np.where(near, of_m, most).min(axis=1))
                new_m = np.minimum(of_m, np.where(near, new_q[:, None], most).min(axis=0))
                if (new_q == of_q).all() and (new_m == of_m).all():
                    break
                of_q, of_m = new_q, new_m
            a += [ids[q], own[m]]
            b += [of_q, of_m]
            n += [near.sum(axis=1), np.zeros(len(m), dtype=np.int64)]
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.int64())
        yield pa.RecordBatch.from_arrays([join(a), join(b), join(n)], names=["a", "b", "n"])


def linked_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``embeddings`` (vec_id, embedding, ...).

    Vectors of different lengths compare as if the shorter went on with zeros.  Null, zero and non-finite vectors
    link with nothing, as do rows without vec_id (their component_id is null).  Rows that share a vec_id count as
    one vector: they don't link with each other, and each carries the links of all.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(2, width)

    def normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, good = unit_rows(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pa.array([u.tobytes() for u in units], pa.binary())],
                                             names=["vec_id", "unit"])

    units = stored(rows.where("vec_id is not null").mapInArrow(normalised, "vec_id long, unit binary"))
    total = units.count()
    words = max(1, round((total / CELL_ROWS) ** 0.5))
    sample = units.sample(fraction=min(1.0, max(SAMPLE_ROWS, 16 * words) / max(total, 1)), seed=1).toArrow()
    everything = embeddings.select("vec_id")
    if not sample.num_rows:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    points, ids = _matrix(sample["unit"], width), sample["vec_id"].to_numpy()
    grid = Grid(points, words)
    chosen = np.random.default_rng(2).permutation(len(points))[:QUERIES]
    visits = _visits_needed(units, grid, points[chosen], ids[chosen])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = grid.nearest(_matrix(batch.column(1), width), visits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))], names=["vec_id", "unit", "cells"])

    walks = stored(units.mapInArrow(placed, "vec_id long, unit binary, cells array<long>"))
    homes = walks.select(F.col("cells")[0].alias("cell"), "vec_id", "unit")
    visitors = walks.select(F.explode("cells").alias("cell"), "vec_id", "unit")
    blocks = lambda df: df.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    split = blocks(homes).withColumnRenamed("blocks", "homes").join(blocks(visitors).withColumnRenamed("blocks", "visitors"), "cell")
    split = stored(split)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    member = (homes.join(split, "cell").groupBy("cell", part("homes").alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "unit")).alias("members")))
    query = (visitors.join(split, "cell").groupBy("cell", part("visitors").alias("part"), "homes")
             .agg(F.collect_list(F.struct("vec_id", "unit")).alias("queries"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1))))
    found = stored(query.join(member, ["cell", "block"]).select("queries.vec_id", "queries.unit", F.col("members.vec_id").alias("own"), F.col("members.unit").alias("of"))
                   .mapInArrow(_compare, "a long, b long, n long")
                   .groupBy("a", "b").agg(F.sum("n").alias("n")))
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("links"))
    component = connected_components(found.select("a", "b")).withColumnRenamed("node", "vec_id")
    component_id = F.coalesce("component", "vec_id")
    return (everything.join(links, "vec_id", "left").join(component, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
                    F.coalesce(component_id == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors in the whole embedding table."""
    return linked_vectors(read(spark, data_dir, "embeddings"))
