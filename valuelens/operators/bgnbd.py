"""Probabilistic customer value: BG/NBD purchase counts and Gamma-Gamma
spend, fitted by distributed likelihood aggregation and applied per
customer.

Fitting.  Customers are compressed to distinct (frequency, recency, age)
with counts (for spend: distinct (frequency, mean value)) and checkpointed.
Each optimiser step evaluates the penalised mean log-likelihood at a batch
of parameter points in ONE Spark job: every task sums ``count * ll`` over
its rows for all points (vectorised numpy) and only one number per point
and task comes back.  The driver runs a quasi-Newton (BFGS) loop in
log-parameter space on those few numbers.  If a fit does not converge the
penalty escalates through a fixed candidate list.

Scoring.  Parameters are driver-side scalars inlined as literals, so
P(alive), expected spend and discounting are plain Column arithmetic;
expected purchases need the Gauss hypergeometric series and run in an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.constants import ANNUAL_DISCOUNT_RATE, DEFAULT_PENALIZER, PROFIT_MARGIN
from valuelens.functions import special
from valuelens.session import checkpoint_dir

DEFAULT_BGNBD = {"r": 0.243, "alpha": 4.414, "a": 0.793, "b": 2.426}
BGNBD_NAMES = ["r", "alpha", "a", "b"]
GG_NAMES = ["p", "q", "v"]
DEFAULT_GAMMA_GAMMA = {"p": 6.25, "q": 3.74, "v": 15.44}


# A fit that doesn't converge is tried again with ten times the penalty, so many times at most.
PENALTY_RETRIES = 3


@dataclass
class FitResult:
    params: dict
    log_likelihood: float
    penalizer: float
    converged: bool
    iterations: int
    n: int
    history: list = field(default_factory=list)

    @property
    def aic(self) -> float:
        return -2.0 * self.log_likelihood + 2.0 * len(self.params)


def compress_counts(inputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (x, t_x, T) with counts, checkpointed for the many passes."""
    checkpoint_dir(inputs.sparkSession)
    stats = inputs.groupBy(*by, F.col("frequency").cast("double").alias("x"),
                           F.col("recency_days").cast("double").alias("t_x"),
                           F.col("t_days").cast("double").alias("T")) \
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    return _sized(stats.checkpoint(eager=True))


ROWS_PER_FIT_TASK = 200_000


def _sized(stats: DataFrame) -> DataFrame:
    """Few tasks for a small compressed table, more as it grows."""
    rows = stats.count()
    parts = max(1, min(stats.rdd.getNumPartitions(), math.ceil(rows / ROWS_PER_FIT_TASK)))
    return stats.coalesce(parts).checkpoint(eager=True) if parts < stats.rdd.getNumPartitions() else stats


def compress_spend(inputs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    checkpoint_dir(inputs.sparkSession)
    rep = inputs.where((F.col("frequency") > 0) & (F.col("monetary_avg") > 0))
    stats = rep.groupBy(*by, F.col("frequency").cast("double").alias("x"), F.col("monetary_avg").alias("m")) \
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    return _sized(stats.checkpoint(eager=True))


def _batched_sums(stats: DataFrame, by: str | None, points: dict, loglik) -> dict:
    """Sum of n * ll(point) for every point of each group of ``by``, one job."""
    places = [(k, list(map(float, p))) for k, some in points.items() for p in some]

    def run(batches):
        acc = np.zeros(len(places))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for k, rows in pdf.groupby(by) if by else ((0, pdf),):
                n = rows["n"].to_numpy()
                cols = {c: rows[c].to_numpy() for c in rows.columns if c not in ("n", by)}
                for i, (of, p) in enumerate(places):
                    if of == k:
                        with np.errstate(all="ignore"):
                            acc[i] += float(np.sum(n * loglik(p, cols)))
        yield pd.DataFrame({"k": np.arange(len(places), dtype=np.int64), "s": acc})

    # one partial sum per task and point comes back: bounded by tasks x points
    rows = stats.mapInPandas(run, "k long, s double").collect()
    out = np.zeros(len(places))
    for r in rows:
        out[r["k"]] += r["s"]
    return {k: out[[i for i, (of, _) in enumerate(places) if of == k]] for k in points}


def _bgnbd_ll(p, c):
    r, alpha, a, b = p
    return special.bgnbd_log_likelihood(r, alpha, a, b, c["x"], c["t_x"], c["T"])


def _gg_ll(p, c):
    pp, q, v = p
    return special.gamma_gamma_log_likelihood(pp, q, v, c["x"], c["m"])


def _bfgs(phi0: np.ndarray, max_iter: int = 100, gtol: float = 1e-6, ftol: float = 1e-12):
    """Quasi-Newton minimisation with central-difference gradients.  A
    generator: it yields the points whose values it wants next and is sent
    them.  Each iteration asks once (one Spark job) for the full step with the
    gradient stencil around it, so the accepted point's gradient is known
    without another pass, and a second time for shorter steps if that fails."""
    dim = len(phi0)
    h = 1e-5
    eye = np.eye(dim)
    block = 2 * dim + 1
    steps = [1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001]

    def stencil(p):
        return [p] + [p + h * eye[i] for i in range(dim)] + [p - h * eye[i] for i in range(dim)]

    def split(vals):
        f = vals[0]
        g = (vals[1:dim + 1] - vals[dim + 1:2 * dim + 1]) / (2 * h)
        return f, g

    phi = np.asarray(phi0, dtype=np.float64)
    f0, g = split((yield stencil(phi)))
    H = eye.copy()
    history = [(0, float(f0), float(np.linalg.norm(g)))]
    if not (np.isfinite(f0) and np.all(np.isfinite(g))):
        return phi, f0, False, 0, history
    for it in range(1, max_iter + 1):
        if np.linalg.norm(g, np.inf) < gtol:
            return phi, f0, True, it, history
        d = -H @ g
        if g @ d >= 0:
            H = eye.copy()
            d = -g
        # the full step nearly always does: the shorter ones are only asked for when it fails
        trials = []
        for asked in (steps[:1], steps[1:]):
            vals = yield [p for s_ in asked for p in stencil(phi + s_ * d)]
            trials += [split(vals[i * block:(i + 1) * block]) for i in range(len(asked))]
            ok = [i for i, (fv, gv) in enumerate(trials) if np.isfinite(fv) and np.all(np.isfinite(gv))
                  and fv <= f0 + 1e-4 * steps[i] * (g @ d)]
            if ok:
                break
        if not ok:
            finite = [i for i, (fv, gv) in enumerate(trials) if np.isfinite(fv) and np.all(np.isfinite(gv))]
            best = min(finite, key=lambda i: trials[i][0]) if finite else None
            if best is None or trials[best][0] >= f0:
                return phi, f0, bool(np.linalg.norm(g, np.inf) < 1e-3), it, history
            ok = [best]
        i = ok[0]
        f_new, g_new = trials[i]
        step = steps[i] * d
        y = g_new - g
        sy = float(step @ y)
        if sy > 1e-12:
            rho = 1.0 / sy
            V = eye - rho * np.outer(step, y)
            H = V @ H @ V.T + rho * np.outer(step, step)
        phi = phi + step
        done = abs(f0 - f_new) <= ftol * max(1.0, abs(f0))
        f0, g = f_new, g_new
        history.append((it, float(f0), float(np.linalg.norm(g))))
        if done:
            return phi, f0, True, it, history
    return phi, f0, False, max_iter, history


def _fit_steps(total: float, unit: np.ndarray, names: list[str], penalizer: float):
    """Maximise the penalised likelihood.  A generator: it yields parameter
    sets and is sent their log-likelihoods over all rows."""
    last = None
    for pen in (penalizer * 10.0 ** k for k in range(PENALTY_RETRIES + 1)):
        steps = _bfgs(np.zeros(len(names)))
        points = next(steps)
        while True:
            thetas = np.exp(np.asarray(points))
            sums = yield thetas * unit
            vals = -sums / total + pen * np.sum(thetas ** 2, axis=1)
            try:
                points = steps.send(np.where(np.isfinite(vals), vals, np.inf))
            except StopIteration as end:
                phi, _, converged, iters, hist = end.value
                break
        theta = np.exp(phi) * unit
        ll = float((yield theta[None, :])[0])
        last = FitResult(dict(zip(names, map(float, theta))), ll, pen, converged and math.isfinite(ll), iters,
                         int(total), hist)
        if last.converged:
            return last
    return last


def _fit_each(stats: DataFrame, by: str | None, loglik, names: list[str], penalizer: float,
              unit_of: tuple[str, str]) -> dict:
    """Fit the rows of each value of ``by`` on their own, with one job per step for all of them.

    ``unit_of`` names the parameter that is measured in units of the data (time or money) and a column with them: it
    is fitted and penalised in multiples of that column's mean, so days and weeks, or pounds and pence, give the
    same model."""
    name, column = unit_of
    group = F.col(by) if by else F.lit(0)
    sizes = stats.groupBy(group.alias("k")).agg(F.sum("n"), F.sum(F.col("n") * F.col(column))).collect()
    fits = {k: _fit_steps(total, np.array([weighted / total if n == name and weighted > 0 else 1.0 for n in names]), names, penalizer)
            for k, total, weighted in sizes if total and total > 0}
    asked, found = {k: next(steps) for k, steps in fits.items()}, {}
    while asked:
        for k, sums in _batched_sums(stats, by, asked, loglik).items():
            try:
                asked[k] = fits[k].send(sums)
            except StopIteration as end:
                found[k] = end.value
                del asked[k]
    return found


def _fit(stats: DataFrame, loglik, names: list[str], penalizer: float, unit_of: tuple[str, str]) -> FitResult:
    found = _fit_each(stats, None, loglik, names, penalizer, unit_of)
    if not found:
        raise ValueError("no rows to fit")
    return found[0]


def fit_bgnbd(stats: DataFrame, penalizer: float = DEFAULT_PENALIZER) -> FitResult:
    return _fit(stats, _bgnbd_ll, BGNBD_NAMES, penalizer, ("alpha", "T"))


def fit_gamma_gamma(stats: DataFrame, penalizer: float = DEFAULT_PENALIZER) -> FitResult:
    return _fit(stats, _gg_ll, GG_NAMES, penalizer, ("v", "m"))


def fit_each(inputs: DataFrame, by: str, penalizer: float = DEFAULT_PENALIZER) -> dict:
    """Both models for each value of ``by``: {value: (count model, spend model)}."""
    counts = _fit_each(compress_counts(inputs, [by]), by, _bgnbd_ll, BGNBD_NAMES, penalizer, ("alpha", "T"))
    spend = _fit_each(compress_spend(inputs, [by]), by, _gg_ll, GG_NAMES, penalizer, ("v", "m"))
    return {k: (counts[k].params, spend[k].params if k in spend else DEFAULT_GAMMA_GAMMA) for k in counts}


def forecast_revenue(features: DataFrame, by: str, models: dict, days: float) -> DataFrame:
    """``features`` with ``predicted``: purchases expected within ``days`` times the expected order value, by the
    models of the row's ``by``."""
    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            params = [{**models[k][0], **models[k][1]} for k in pdf[by]]
            r, alpha, a, b, p, q, v = (np.array([one[name] for one in params]) for name in (*BGNBD_NAMES, *GG_NAMES))
            x, m = pdf["frequency"].to_numpy(float), pdf["monetary_avg"].to_numpy(float)
            orders = special.expected_purchases(r, alpha, a, b, x, pdf["recency_days"].to_numpy(float), pdf["t_days"].to_numpy(float), days)
            # without a repeat purchase, or with too few for the mean to exist, the customer's own average stands
            enough = (x > 0) & (p * x + q > 1)
            value = np.where(enough, p * (v + x * m) / np.where(enough, p * x + q - 1, 1), m)
            yield pdf.assign(predicted=np.maximum(orders, 0.0) * value)
    return features.mapInPandas(run, type(features.schema)([*features.schema.fields]).add("predicted", "double"))


def params_frame(spark, fit: FitResult, model: str) -> DataFrame:
    """One-row parameter table: parameters (finite, floored at 1e-6),
    log-likelihood, AIC, penalty used, convergence and sample size."""
    row = {k: max(v, 1e-6) if math.isfinite(v) else None for k, v in fit.params.items()}
    row.update(model=model, log_likelihood=fit.log_likelihood if math.isfinite(fit.log_likelihood) else None,
               aic=fit.aic if math.isfinite(fit.aic) else None, penalizer=fit.penalizer,
               converged=fit.converged, iterations=fit.iterations, n=fit.n)
    return spark.createDataFrame(pd.DataFrame([row]))


# ---------------------------------------------------------------- scoring

def p_alive_col(params: dict, x: Column, t_x: Column, T: Column) -> Column:
    r, alpha, a, b = (F.lit(float(params[k])) for k in BGNBD_NAMES)
    xd = x.cast("double")
    odds = a / (b + xd - 1) * F.pow((alpha + T) / (alpha + t_x), r + xd)
    return F.lit(1.0) / (F.lit(1.0) + F.when(x > 0, odds).otherwise(F.lit(0.0)))


def expected_purchases_col(params: dict, horizon_days: float, x: Column, t_x: Column, T: Column) -> Column:
    r, alpha, a, b = (float(params[k]) for k in BGNBD_NAMES)
    t = float(horizon_days)

    @F.pandas_udf("double")
    def purchases(xs: pd.Series, txs: pd.Series, Ts: pd.Series) -> pd.Series:
        return pd.Series(special.expected_purchases(r, alpha, a, b, xs.to_numpy(float), txs.to_numpy(float),
                                                    Ts.to_numpy(float), t))
    return purchases(x.cast("double"), t_x.cast("double"), T.cast("double"))


def expected_avg_profit_col(gg: dict, x: Column, m: Column) -> Column:
    p, q, v = (F.lit(float(gg[k])) for k in GG_NAMES)
    xd = x.cast("double")
    return F.when(x > 0, p * (v + xd * m) / (p * xd + q - 1)).otherwise(m)


def annuity_factor(horizon_days: float) -> float:
    years = horizon_days / 365.0
    return (1.0 - (1.0 + ANNUAL_DISCOUNT_RATE) ** (-years)) / ANNUAL_DISCOUNT_RATE


def discounted_ltv_col(purchases: Column, profit: Column, horizon_days: float) -> Column:
    """max(0, purchases * profit * margin * annuity factor); the factor
    multiplies the whole-horizon total, as the published value models do."""
    return F.greatest(F.lit(0.0), purchases * profit * F.lit(PROFIT_MARGIN) * F.lit(annuity_factor(horizon_days)))


HORIZONS = {"12m": 365, "24m": 730, "36m": 1095}


def score_customers(inputs: DataFrame, bg: dict, gg: dict) -> DataFrame:
    """P(alive), expected purchases, expected spend and discounted value per
    customer for 12 / 24 / 36 months."""
    x, tx, T = F.col("frequency"), F.col("recency_days"), F.col("t_days")
    out = inputs.select("customer_id", "frequency", "recency_days", "t_days", "monetary_avg",
                        p_alive_col(bg, x, tx, T).alias("p_alive"),
                        *[expected_purchases_col(bg, d, x, tx, T).alias(f"purchases_{d}d") for d in HORIZONS.values()],
                        expected_avg_profit_col(gg, x, F.col("monetary_avg")).alias("expected_avg_profit"))
    for name, d in HORIZONS.items():
        out = out.withColumn(f"ltv_{name}", discounted_ltv_col(F.col(f"purchases_{d}d"),
                                                                F.col("expected_avg_profit"), d))
    return out


def confidence_interval(scored: DataFrame, bg: dict, n_draws: int = 100, rel_sd: float = 0.10,
                        seed: int = 42, horizons=("12m", "36m")) -> DataFrame:
    """p5 / p95 of value under +-10 % relative Gaussian noise on the count
    parameters.  Draws are a small seeded array shipped to the tasks; each
    Arrow batch evaluates all draws at once, so rows never explode into
    customer x draw pairs."""
    rng = np.random.default_rng(seed)
    base = np.array([bg[k] for k in BGNBD_NAMES])
    draws = np.abs(base * (1.0 + rel_sd * rng.standard_normal((n_draws, 4))))
    days = [HORIZONS[h] for h in horizons]
    factors = [annuity_factor(d) for d in days]

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf["frequency"].to_numpy(float)[:, None]
            tx = pdf["recency_days"].to_numpy(float)[:, None]
            T = pdf["t_days"].to_numpy(float)[:, None]
            prof = pdf["expected_avg_profit"].to_numpy(float)[:, None]
            out = {"customer_id": pdf["customer_id"].to_numpy()}
            r, alpha, a, b = (draws[None, :, i] for i in range(4))
            for h, d, fac in zip(horizons, days, factors):
                # all draws of all rows of the batch in one broadcast evaluation
                vals = special.expected_purchases(r, alpha, a, b, x, tx, T, d)
                ltv = np.maximum(0.0, vals * prof * PROFIT_MARGIN * fac)
                out[f"ltv_{h}_lower"] = np.percentile(ltv, 5, axis=1)
                out[f"ltv_{h}_upper"] = np.percentile(ltv, 95, axis=1)
            yield pd.DataFrame(out)

    schema = "customer_id string, " + ", ".join(f"ltv_{h}_lower double, ltv_{h}_upper double" for h in horizons)
    return scored.select("customer_id", "frequency", "recency_days", "t_days", "expected_avg_profit") \
        .mapInPandas(run, schema)


def palive_grid(bg: dict, spark, max_frequency: int = 50, max_recency: int = 365, step: int = 5,
                T: float = 365.0) -> DataFrame:
    """P(alive) over a frequency x recency grid (recency capped at T - 1)."""
    f = spark.range(0, max_frequency + 1, step).select(F.col("id").cast("int").alias("frequency"))
    grid = f.select("frequency", F.explode(F.sequence(F.lit(0), F.lit(max_recency), F.lit(step))).alias("_r")) \
        .select("frequency", F.col("_r").cast("double").alias("recency")).where(F.col("recency") <= T)
    rec = F.least(F.col("recency"), F.lit(T - 1))
    return grid.select("frequency", "recency",
                       p_alive_col(bg, F.col("frequency"), rec, F.lit(T)).alias("p_alive"))


def palive_matrix(grid: DataFrame, max_recency: int = 365, step: int = 5) -> DataFrame:
    """Wide P(alive) matrix: one row per frequency, one column per recency of
    the grid (named ``r<days>``), values taken as they are (one per cell)."""
    days = list(range(0, max_recency + 1, step))
    wide = grid.withColumn("_r", F.col("recency").cast("int")).groupBy("frequency") \
        .pivot("_r", days).agg(F.first("p_alive"))
    return wide.select("frequency", *[F.col(str(d)).alias(f"r{d}") for d in days])
