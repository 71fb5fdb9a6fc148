"""Order-dependent computations that stay distributed.

A window without PARTITION BY, or one whose partition holds a hot key (one
customer with a third of all rows), runs in a single task.  The helpers here
avoid that: rows are range-partitioned on the full ordering, each task
computes running counts/sums for its slice, and only one summary row per
*task* (not per row or per key) returns to the driver, which turns the
summaries into offsets applied as a literal map.

The range-partitioned, locally numbered frame is checkpointed once so that
the summary pass and the final pass see exactly the same rows in the same
partitions, and so that a lost executor does not force a recomputation that
could sample different range bounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.session import checkpoint_dir

_PID, _LSEQ, _LCUM, _ROW = "_vl_pid", "_vl_lseq", "_vl_lcum", "_vl_row"


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, for operators
    that read the same input in several passes (a reliable checkpoint also
    survives the loss of the executors that computed it)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _as_sort(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def _row_key(pdf: pd.DataFrame, key_names: list[str], i: int) -> tuple:
    return tuple(None if pd.isna(v) else v for v in (pdf[k].iat[i] for k in key_names))


def _local_running(key_names: list[str], weight: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carry_key, carry_seq, carry_cum = None, 0, 0.0
        row0 = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if key_names:
                new = np.zeros(n, dtype=bool)
                new[0] = True
                for k in key_names:
                    col = pdf[k]
                    prev = col.shift(1)
                    same = (col == prev) | (col.isna() & prev.isna())
                    new |= ~same.to_numpy(dtype=bool)
                new[0] = True
                first_key = _row_key(pdf, key_names, 0)
                first_is_carry = carry_key is not None and first_key == carry_key
            else:
                new = np.zeros(n, dtype=bool)
                new[0] = True
                first_is_carry = carry_key is not None
            gid = np.cumsum(new) - 1
            ones = np.ones(n, dtype=np.int64)
            seq = pd.Series(ones).groupby(gid).cumsum().to_numpy()
            w = (pdf[weight].fillna(0.0).to_numpy(dtype=np.float64) if weight else ones.astype(np.float64))
            cum = pd.Series(w).groupby(gid).cumsum().to_numpy()
            if first_is_carry:
                first_group = gid == 0
                seq = seq + np.where(first_group, carry_seq, 0)
                cum = cum + np.where(first_group, carry_cum, 0.0)
            carry_key = _row_key(pdf, key_names, n - 1) if key_names else ()
            carry_seq, carry_cum = int(seq[-1]), float(cum[-1])
            out = pdf.copy()
            out[_PID] = np.int32(pid)
            out[_LSEQ] = seq.astype(np.int64)
            out[_LCUM] = cum
            out[_ROW] = np.arange(row0, row0 + n, dtype=np.int64)
            row0 += n
            yield out
    return run


def running_position(df: DataFrame, keys: Sequence[str], order: Sequence, *,
                     weight: str | None = None, seq_col: str = "position",
                     cum_col: str | None = None, num_partitions: int | None = None,
                     materialize: bool = True) -> DataFrame:
    """Add the 1-based position of each row inside its ``keys`` group in
    ``order`` (``seq_col``) and, with ``weight``, the inclusive running sum of
    that column (``cum_col``).  ``keys=[]`` numbers the whole frame.

    Ties in ``order`` are broken arbitrarily; pass a total order (for example
    a trailing id) for repeatable results.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = list(keys)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if materialize:
        # range sampling and the numbering pass both read the input: compute it once
        df = df.checkpoint(eager=True)
    sort_cols = [F.col(k).asc() for k in keys] + [_as_sort(o) for o in order]
    ranged = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    out_schema = T.StructType(df.schema.fields + [
        T.StructField(_PID, T.IntegerType()), T.StructField(_LSEQ, T.LongType()),
        T.StructField(_LCUM, T.DoubleType()), T.StructField(_ROW, T.LongType())])
    local = ranged.mapInPandas(_local_running(keys, weight), out_schema).checkpoint(eager=True)

    key_struct = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    summary = (local.groupBy(_PID)
               .agg(F.min_by(key_struct, F.col(_ROW)).alias("first_key"),
                    F.max_by(F.struct(key_struct.alias("k"), F.col(_LSEQ).alias("s"),
                                      F.col(_LCUM).alias("c")), F.col(_ROW)).alias("last"))
               .orderBy(_PID).collect())

    # offsets for the first key of each task: sums of that key in earlier tasks
    offsets = []
    carry_key, carry_seq, carry_cum = object(), 0, 0.0
    for row in summary:
        pid, first_key, last = row[_PID], row["first_key"], row["last"]
        s_off, c_off = (carry_seq, carry_cum) if first_key == carry_key else (0, 0.0)
        if s_off or c_off:
            offsets.append((pid, int(s_off), float(c_off), *(list(first_key) if keys else [])))
        if last["k"] == first_key:
            carry_key, carry_seq, carry_cum = first_key, s_off + last["s"], c_off + last["c"]
        else:
            carry_key, carry_seq, carry_cum = last["k"], last["s"], last["c"]

    if offsets:
        # at most one row per task: a bounded table, broadcast on the task id
        off_schema = T.StructType([T.StructField(_PID, T.IntegerType()), T.StructField("_so", T.LongType()),
                                   T.StructField("_co", T.DoubleType())]
                                  + [T.StructField(f"_k{i}", df.schema[k].dataType) for i, k in enumerate(keys)])
        off = spark.createDataFrame(offsets, off_schema)
        joined = local.join(F.broadcast(off), _PID, "left")
        same = F.col("_so").isNotNull()
        for i, k in enumerate(keys):
            same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
        seq_value = F.col(_LSEQ) + F.when(same, F.col("_so")).otherwise(F.lit(0))
        cum_value = F.col(_LCUM) + F.when(same, F.col("_co")).otherwise(F.lit(0.0))
        local = joined
        extra = ["_so", "_co"] + [f"_k{i}" for i in range(len(keys))]
    else:
        seq_value, cum_value, extra = F.col(_LSEQ), F.col(_LCUM), []
    result = local.withColumn(seq_col, seq_value.cast("long"))
    if cum_col:
        result = result.withColumn(cum_col, cum_value)
    return result.drop(_PID, _LSEQ, _LCUM, _ROW, *extra)


MAX_BROADCAST_GROUPS = 50_000
# Above this many distinct values in one group the quantiles are located by
# distributed ranking instead of a single-task percentile aggregate.
MAX_DISTINCT_PER_TASK = 1_000_000


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], *,
                    group: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Linear-interpolated quantiles (position q*(n-1), zero-based, ascending)
    of ``value`` per ``group``, exact, without holding a group in one task.

    Values are first compressed to (group, value, count) map-side.  When the
    largest group has at most ``MAX_DISTINCT_PER_TASK`` distinct values (a
    checked bound) Spark's exact ``percentile`` with frequencies finishes the
    job; otherwise the counts are ranked with :func:`running_position` and
    each requested position is located by a range predicate against the
    running counts.  Returns one row per group
    with columns ``q0, q1, ...`` in the order of ``probs`` and ``n``.
    """
    group = list(group)
    base = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    checkpoint_dir(df.sparkSession)
    counted = base.groupBy(*group, value).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).cast("double").alias("_cnt")).checkpoint(eager=True)
    if weight is None:
        largest = counted.groupBy(*group).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).first()[0] or 0
        if largest <= MAX_DISTINCT_PER_TASK:
            # proven small: every group's distinct values fit one task's map
            pct = F.percentile(F.col(value), [float(p) for p in probs], F.col("_cnt").cast("long"))
            wide = counted.groupBy(*group).agg(pct.alias("_qs"), F.sum("_cnt").cast("long").alias("n"))
            return wide.select(*group, *[F.col("_qs")[i].alias(f"q{i}") for i in range(len(probs))], "n")
    ranked = running_position(counted, group, [F.col(value).asc()], weight="_cnt",
                              seq_col="_pos", cum_col="_cum", materialize=False)
    # each distinct value covers zero-based ranks [cum - cnt, cum - 1]
    ranked = ranked.withColumn("_lo", F.col("_cum") - F.col("_cnt")).withColumn("_hi", F.col("_cum") - 1)
    totals = counted.groupBy(*group).agg(F.sum("_cnt").alias("_n"))
    targets = totals.select(*group, "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_qi", "_p")) \
        .withColumn("_x", F.col("_p") * (F.col("_n") - 1)) \
        .withColumn("_r0", F.floor("_x")).withColumn("_r1", F.ceil("_x")) \
        .withColumn("_f", F.col("_x") - F.col("_r0"))
    few_groups = not group or totals.limit(MAX_BROADCAST_GROUPS + 1).count() <= MAX_BROADCAST_GROUPS
    hint = F.broadcast if few_groups else (lambda d: d)
    sides = []
    for side in ("_r0", "_r1"):
        t = hint(targets).alias("t")
        r = ranked.alias("r")
        cond = [F.col(f"t.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group]
        cond += [F.col(f"t.{side}") >= F.col("r._lo"), F.col(f"t.{side}") <= F.col("r._hi")]
        sides.append(t.join(r, cond).select(*[F.col(f"t.{g}").alias(g) for g in group], F.col("t._qi").alias("_qi"),
                                             F.col(f"r.{value}").alias(side + "_v")))
    joined = targets.join(sides[0], [*group, "_qi"]).join(sides[1], [*group, "_qi"])
    joined = joined.withColumn("_q", F.col("_r0_v") + F.col("_f") * (F.col("_r1_v") - F.col("_r0_v")))
    wide = joined.groupBy(*group).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probs))],
        F.max("_n").cast("long").alias("n"))
    return wide
