"""Stacked value model: a boosted-tree meta-learner over the count model,
the delivered sequence model and customer features, with horizon
consistency, effective blend weights, calibration, a two-stage hurdle
alternative, and validation against both base models.

All learners are MLlib estimators (distributed histogram / tree
aggregation); blend grids are evaluated for every grid value in one
aggregate."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.constants import META_FEATURES
from valuelens.functions.columns import max_cac_of, segment_of
from valuelens.functions.ordered import exact_quantiles
from valuelens.operators import evaluation

FILL_DEFAULTS = {"purchase_variance": 0.0, "orders_count": 1.0, "avg_days_between_orders": 30.0,
                 "unique_categories": 1.0}


def meta_features(bg_scores: DataFrame, seq_scores: DataFrame, features: DataFrame) -> DataFrame:
    """Count-model scores (inner) x sequence-model scores (inner) x features
    (left), remaining nulls -> 0.  ``bg_scores``: customer_id, ltv_12m,
    ltv_36m, p_alive; ``seq_scores``: customer_id, ltv_12m, ltv_36m."""
    bg = bg_scores.select("customer_id", F.col("ltv_12m").alias("bgnbd_ltv_12m"),
                          F.col("ltv_36m").alias("bgnbd_ltv_36m"), F.col("p_alive").alias("probability_alive"))
    sq = seq_scores.select("customer_id", F.col("ltv_12m").alias("transformer_ltv_12m"),
                           F.col("ltv_36m").alias("transformer_ltv_36m"))
    ft = features.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(FILL_DEFAULTS[c])).alias(c)
                                          if c in FILL_DEFAULTS else F.col(c).cast("double").alias(c)
                                          for c in ["frequency", "monetary_avg", "recency_days", "t_days",
                                                    "purchase_variance", "orders_count",
                                                    "avg_days_between_orders", "unique_categories"]])
    meta = bg.join(sq, "customer_id").join(ft, "customer_id", "left")
    return meta.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                        for c in META_FEATURES])


def with_weights(train: DataFrame, label: str) -> DataFrame:
    """Training weight = clip(y / mean y, 0.5, 5)."""
    m = train.agg(F.avg(label).alias("_m"))
    return train.join(F.broadcast(m), how="left").withColumn(
        "_w", F.when(F.col("_m") > 0, F.least(F.lit(5.0), F.greatest(F.lit(0.5), F.col(label) / F.col("_m"))))
        .otherwise(F.lit(1.0))).drop("_m")


def gbt(label: str, prediction: str, max_iter: int = 40, depth: int = 4, step: float = 0.15, subsample: float = 0.8,
        seed: int = 42):
    from pyspark.ml.regression import GBTRegressor
    return GBTRegressor(featuresCol="_features", labelCol=label, predictionCol=prediction, maxIter=max_iter,
                        maxDepth=depth, stepSize=step, subsamplingRate=subsample, featureSubsetStrategy="0.8",
                        minInstancesPerNode=5, seed=seed, weightCol="_w")


def assemble(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=META_FEATURES, outputCol="_features").transform(df)


def fit_meta_learner(train: DataFrame, log_target: bool = True, **params):
    """Two regressors (12 and 36 months) on log1p targets, fitted as
    concurrent jobs.  ``train`` = meta features + actual_ltv_12m / 36m."""
    data = assemble(train)
    for h in ("12m", "36m"):
        data = data.withColumn(f"_y{h}", F.log1p(F.greatest(F.col(f"actual_ltv_{h}"), F.lit(0.0)))
                               if log_target else F.col(f"actual_ltv_{h}"))
    data = with_weights(data, "actual_ltv_12m")

    def fit(h):
        return h, gbt(f"_y{h}", f"_p{h}", **params).fit(data)
    with ThreadPoolExecutor(max_workers=2) as pool:
        return dict(pool.map(fit, ["12m", "36m"])), log_target


def predict_meta(models, meta: DataFrame) -> DataFrame:
    """Invert the target transform, clip at 0, enforce 36m >= 12m, 24m as the
    geometric mean, and the implied blend weights of the base models."""
    fitted, log_target = models
    data = assemble(meta)
    data = fitted["12m"].transform(data)
    data = fitted["36m"].transform(data)
    inv = (lambda c: F.expm1(F.greatest(c, F.lit(0.0)))) if log_target else (lambda c: F.greatest(c, F.lit(0.0)))
    p12 = inv(F.col("_p12m"))
    out = data.withColumn("ltv_12m", p12).withColumn("ltv_36m", F.greatest(inv(F.col("_p36m")), F.col("ltv_12m")))
    out = out.withColumn("ltv_24m", F.sqrt(F.col("ltv_12m") * F.col("ltv_36m")))
    return effective_weights(out).drop("_features", "_p12m", "_p36m")


def effective_weights(pred: DataFrame) -> DataFrame:
    """w_bgnbd = |p - transformer| / (|p - bgnbd| + |p - transformer| + 1e-6),
    w_transformer = 1 - w_bgnbd, both clipped to [0, 1]."""
    p, b, t = F.col("ltv_12m"), F.col("bgnbd_ltv_12m"), F.col("transformer_ltv_12m")
    w = F.abs(p - t) / (F.abs(p - b) + F.abs(p - t) + F.lit(1e-6))
    return pred.withColumn("meta_weight_bgnbd", F.least(F.greatest(w, F.lit(0.0)), F.lit(1.0))) \
        .withColumn("meta_weight_transformer", F.least(F.greatest(1 - w, F.lit(0.0)), F.lit(1.0)))


def _ev(df: DataFrame, pred: str, actual: str = "actual_ltv_12m") -> DataFrame:
    return df.select("customer_id", F.col(pred).alias("predicted"), F.col(actual).alias("actual"))


def validate_stack(pred: DataFrame) -> DataFrame:
    """Holdout metrics of the stack and of both base models (12 months), and
    the stack's MAE improvement over each."""
    rows = None
    for name, col in [("fusion", "ltv_12m"), ("bgnbd", "bgnbd_ltv_12m"), ("transformer", "transformer_ltv_12m")]:
        ev = _ev(pred, col)
        m = evaluation.regression_metrics(ev).select(F.lit(name).alias("model"), "n", "mae", "mae_pct", "rmse", "r2") \
            .join(evaluation.gini(ev).select("gini"), how="left") \
            .join(evaluation.top_decile_lift(ev).select("lift"), how="left") \
            .join(evaluation.calibration_error(ev).select("calibration_error"), how="left")
        rows = m if rows is None else rows.unionByName(m)
    base = rows.where(F.col("model") == "fusion").select(F.col("mae").alias("_fm"))
    return rows.join(F.broadcast(base), how="left").withColumn(
        "fusion_improvement_pct",
        F.when(F.col("mae") > 0, F.lit(100.0) * (F.col("mae") - F.col("_fm")) / F.col("mae"))).drop("_fm")


def isotonic_recalibrate(train: DataFrame, pred: DataFrame) -> DataFrame:
    """Monotone map fused 12m -> realised 12m (fitted on ``train``), clipped
    at 0; 36m kept >= 12m and 24m recomputed."""
    from pyspark.ml.regression import IsotonicRegression
    iso = IsotonicRegression(featuresCol="ltv_12m", labelCol="actual_ltv_12m", predictionCol="_cal").fit(train)
    out = iso.transform(pred).withColumn("ltv_12m", F.greatest(F.col("_cal"), F.lit(0.0))).drop("_cal")
    out = out.withColumn("ltv_36m", F.greatest(F.col("ltv_36m"), F.col("ltv_12m")))
    return out.withColumn("ltv_24m", F.sqrt(F.col("ltv_12m") * F.col("ltv_36m")))


def backfill(stored: DataFrame, bg_scores: DataFrame, seq_scores: DataFrame) -> DataFrame:
    """``stored`` final scores with missing values taken from the base models' scores, then from each other, then from
    safe defaults: 36 months = 2.5 x 12 months, 24 months = the geometric mean, an even chance to be active."""
    bg = bg_scores.select("customer_id", F.col("ltv_12m").alias("_b12"), F.col("ltv_36m").alias("_b36"), F.col("p_alive").alias("_alive"))
    seq = seq_scores.select("customer_id", F.col("ltv_12m").alias("_s12"), F.col("ltv_36m").alias("_s36"))
    filled = stored.join(bg, "customer_id", "left").join(seq, "customer_id", "left")
    for column, sources in {"ltv_12m": ["_b12", "_s12", F.lit(0.0)], "ltv_36m": ["_b36", "_s36", F.col("ltv_12m") * 2.5],
                            "ltv_24m": [F.sqrt(F.col("ltv_12m") * F.col("ltv_36m"))],
                            "bgnbd_ltv_12m": ["_b12", "ltv_12m"], "bgnbd_ltv_36m": ["_b36", "ltv_36m"],
                            "transformer_ltv_12m": ["_s12", "bgnbd_ltv_12m"], "transformer_ltv_36m": ["_s36", "bgnbd_ltv_36m"],
                            "probability_alive": ["_alive", 1 - F.col("churn_probability"), F.lit(0.5)],
                            "segment": [segment_of(F.col("ltv_36m"))], "max_cac": [max_cac_of(F.col("ltv_36m"))]}.items():
        filled = filled.withColumn(column, F.coalesce(column, *sources))
    return filled.select(stored.columns)


def two_stage_hurdle(train: DataFrame, valid: DataFrame, stack_col: str = "ltv_12m",
                     lambdas: int = 21) -> DataFrame:
    """P(buy) classifier x spend regressor, both isotonic-calibrated; the
    product is capped at 1.2 x its 99th percentile and blended with the
    stack by the lambda minimising MAE + 0.25 x calibration error on the
    validation rows (all lambdas scored in one aggregate)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.regression import GBTRegressor, IsotonicRegression

    va = VectorAssembler(inputCols=META_FEATURES, outputCol="_raw")
    tr = va.transform(train).withColumn("_buy", (F.col("actual_ltv_12m") > 0).cast("double"))
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(tr)
    tr = scaler.transform(tr).withColumn("_cw", F.when(F.col("_buy") == 1, F.lit(4.0)).otherwise(F.lit(1.0)))
    clf = LogisticRegression(featuresCol="_features", labelCol="_buy", weightCol="_cw", maxIter=100,
                             probabilityCol="_prob", rawPredictionCol="_rawp", predictionCol="_cls").fit(tr)
    pos = tr.where(F.col("_buy") == 1).withColumn("_ly", F.log1p("actual_ltv_12m"))
    reg = GBTRegressor(featuresCol="_features", labelCol="_ly", predictionCol="_spend_log", maxIter=30,
                       maxDepth=4, stepSize=0.15, seed=42).fit(pos)

    def score(df):
        d = scaler.transform(va.transform(df))
        d = clf.transform(d).withColumn("_pb", vector_to_array("_prob")[1])
        d = reg.transform(d).withColumn("_spend", F.expm1(F.greatest(F.col("_spend_log"), F.lit(0.0))))
        return d.drop("_raw", "_features", "_prob", "_rawp", "_cls", "_spend_log")

    trs = score(train)
    iso_p = IsotonicRegression(featuresCol="_pb", labelCol="_buy_l", predictionCol="_pb_cal").fit(
        trs.withColumn("_buy_l", (F.col("actual_ltv_12m") > 0).cast("double")))
    iso_s = IsotonicRegression(featuresCol="_spend", labelCol="actual_ltv_12m", predictionCol="_spend_cal").fit(
        trs.where(F.col("actual_ltv_12m") > 0))
    vs = iso_s.transform(iso_p.transform(score(valid)))
    vs = vs.withColumn("hurdle", F.greatest(F.col("_pb_cal"), F.lit(0.0)) * F.greatest(F.col("_spend_cal"), F.lit(0.0)))
    cap = exact_quantiles(vs, "hurdle", [0.99]).select((F.col("q0") * 1.2).alias("_cap"))
    vs = vs.join(F.broadcast(cap), how="left").withColumn("hurdle", F.least(F.col("hurdle"), F.col("_cap")))
    grid = [i / (lambdas - 1) for i in range(lambdas)]
    y = F.col("actual_ltv_12m")

    def blend(lam):
        return F.lit(lam) * F.col("hurdle") + F.lit(1 - lam) * F.col(stack_col)
    agg = vs.agg(F.avg(y).alias("_my"),
                 *[F.avg(F.abs(y - blend(lam))).alias(f"mae_{i}") for i, lam in enumerate(grid)],
                 *[F.avg(blend(lam)).alias(f"mp_{i}") for i, lam in enumerate(grid)]).first()
    my = agg["_my"] or 0.0
    scores = []
    for i, lam in enumerate(grid):
        mae = agg[f"mae_{i}"] or 0.0
        cal = abs(my - (agg[f"mp_{i}"] or 0.0)) / max(abs(my), 1e-9)
        scores.append((mae + 0.25 * cal, lam, mae, cal))
    best = min(scores)
    return vs.select("customer_id", "actual_ltv_12m", F.col("_pb_cal").alias("p_buy"),
                     F.col("_spend_cal").alias("expected_spend"), "hurdle", F.col(stack_col).alias("stack_ltv_12m"),
                     blend(best[1]).alias("blended_ltv_12m"), F.lit(best[1]).alias("blend_lambda"),
                     F.lit(best[2]).alias("blend_mae"), F.lit(best[3]).alias("blend_calibration"))


def param_grid(train: DataFrame, depths=(3, 4, 5), steps=(0.05, 0.1), subsamples=(0.8, 1.0),
               max_iter: int = 20, parallelism: int = 4, seed: int = 42) -> DataFrame:
    """Validation MAE per (depth, learning rate, subsampling) on the 12-month
    log target; MLlib TrainValidationSplit fits grid points concurrently."""
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    data = assemble(train).withColumn("_y", F.log1p(F.greatest(F.col("actual_ltv_12m"), F.lit(0.0)))) \
        .withColumn("_w", F.lit(1.0))
    est = gbt("_y", "_p", max_iter=max_iter, seed=seed)
    grid = ParamGridBuilder().addGrid(est.maxDepth, list(depths)).addGrid(est.stepSize, list(steps)) \
        .addGrid(est.subsamplingRate, list(subsamples)).build()
    tvs = TrainValidationSplit(estimator=est, estimatorParamMaps=grid, trainRatio=0.75, seed=seed,
                               evaluator=RegressionEvaluator(labelCol="_y", predictionCol="_p", metricName="mae"),
                               parallelism=parallelism)
    model = tvs.fit(data)
    spark = train.sparkSession
    rows = [(int(pm[est.maxDepth]), float(pm[est.stepSize]), float(pm[est.subsamplingRate]), float(m))
            for pm, m in zip(grid, model.validationMetrics)]
    return spark.createDataFrame(rows, "max_depth int, learning_rate double, subsample double, validation_mae double") \
        .orderBy("validation_mae", "max_depth", "learning_rate", "subsample")
