"""Statistical models trained on the warehouse: segments, error propensity, forecasts.

Training data never leaves the executors: k-means keeps only its centres on the
driver, the error model is a Spark ML pipeline, and the forecast is a closed-form
least-squares fit from grouped sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions import measures as M
from paystar.plans import marts
from paystar.session import checkpoint_dir

FEATURES = ["f1", "f2", "f3", "f4"]


def segment_features(fact: DataFrame, d_customer: DataFrame, d_date: DataFrame) -> DataFrame:
    """Standardised spending features per lifetime-value customer.

    f1 = ln(1 + lifetime spend), f2 = ln(1 + transactions), f3 = online share,
    f4 = refunded share of spend plus refunds; each scaled to mean 0 and
    population standard deviation 1 over all customers (a constant feature is 0).
    """
    ltv = marts.customer_ltv(fact, d_customer, d_date)
    channel = marts.customer_channel(fact, d_customer).select("customer_id", "online_pct")
    spend = F.col("lifetime_spend").cast("double")
    refunded = F.col("total_refunded").cast("double")
    raw = (ltv.join(channel, "customer_id", "left")
           .select("customer_id",
                   F.log1p(spend).alias("f1"),
                   F.log1p(F.col("total_transactions").cast("double")).alias("f2"),
                   (F.coalesce(F.col("online_pct").cast("double"), F.lit(0.0)) / 100.0).alias("f3"),
                   F.when(spend + refunded == 0, F.lit(0.0))
                   .otherwise(refunded / (spend + refunded)).alias("f4")))
    stats = raw.agg(F.struct(*[x for f in FEATURES for x in (
        F.avg(f).alias(f"{f}_mu"), F.stddev_pop(f).alias(f"{f}_sd"))]).alias("s")).scalar()
    scaled = raw.select("customer_id", *[
        F.when(stats[f"{f}_sd"] > 0, (F.col(f) - stats[f"{f}_mu"]) / stats[f"{f}_sd"])
        .otherwise(F.lit(0.0)).alias(f) for f in FEATURES])
    return scaled


def _distance(centre: list[float]) -> F.Column:
    return F.sqrt(sum((F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, centre)))


def _nearest(centres: list[list[float]]) -> F.Column:
    """Index of the nearest centre (the smallest index on ties)."""
    best = F.least(*[_distance(c) for c in centres]) if len(centres) > 1 else _distance(centres[0])
    pick = F.lit(None).cast("int")
    for i in reversed(range(len(centres))):
        pick = F.when(_distance(centres[i]) <= best, F.lit(i)).otherwise(pick)
    return pick


def kmeans_segments(features: DataFrame, k: int = 5) -> DataFrame:
    """Lloyd's k-means to a fixed point: no customer changes segment.

    Centres live on the driver (``k`` x 4 numbers) and assignments are column
    expressions over the feature table, which is checkpointed once. Each round
    is a single grouped aggregate: the mean of every segment under the current
    centres, and how many customers those centres moved away from the previous
    round's segment. When none moved, the current centres already are the means
    of their own segments. An emptied segment is re-seeded with the point
    farthest from its centre. The start is ``k`` distinct points chosen by a
    hash of their features: reproducible, and found by a distributed top-k.
    """
    checkpoint_dir(features.sparkSession)
    pts = features.checkpoint()
    seeds = (pts.select(*FEATURES).distinct()
             .orderBy(F.xxhash64(*FEATURES), *FEATURES).limit(k).collect())
    if len(seeds) < k:
        raise ValueError(f"{len(seeds)} distinct customers cannot form {k} segments")
    centres = [[float(r[f]) for f in FEATURES] for r in seeds]
    previous = None
    while True:
        current = _nearest(centres)
        moved = (F.lit(1) if previous is None
                 else F.when(current != previous, F.lit(1)).otherwise(F.lit(0)))
        rows = (pts.groupBy(current.alias("segment"))
                .agg(*[F.avg(f).alias(f) for f in FEATURES], F.sum(moved).alias("moved"))
                .collect())
        if previous is not None and len(rows) == k and sum(r["moved"] for r in rows) == 0:
            break
        means = {r["segment"]: [float(r[f]) for f in FEATURES] for r in rows}
        new = []
        for i in range(k):
            if i in means:
                new.append(means[i])
            else:
                far = pts.orderBy(_distance(centres[i]).desc(), "customer_id").first()
                new.append([float(far[f]) for f in FEATURES])
        previous, centres = current, new
    segment = _nearest(centres)
    dist = F.lit(None).cast("double")
    for i, c in enumerate(centres):
        dist = F.when(segment == i, _distance(c)).otherwise(dist)
    return pts.select("customer_id", *FEATURES, segment.cast("int").alias("segment"),
                      dist.alias("distance"))


def error_propensity_model(transactions: DataFrame, holdout: float = 0.2,
                           seed: int = 7) -> DataFrame:
    """Logistic model of P(error) from channel, category, amount and location.

    Trained with Spark ML on a deterministic (id-hashed) split, and reported as
    a calibration table on the held-out rows: one row per 5% band of predicted
    probability with observed error rate, plus the held-out AUC and log loss of
    the model and of the base rate.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = transactions.select(
        F.col("use_chip"),
        F.coalesce(F.col("mcc").cast("string"), F.lit("none")).alias("category"),
        F.col("merchant_state").alias("state"),
        F.log1p(F.abs(F.coalesce(F.col("amount"), F.lit(0)).cast("double"))).alias("log_amount"),
        (F.col("amount") < 0).cast("double").alias("refund"),
        (F.col("errors") != "N/A").cast("double").alias("label"),
        (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1000)) < int(holdout * 1000)).alias("_test"),
    ).fillna({"refund": 0.0})
    train = data.where(~F.col("_test"))
    test = data.where(F.col("_test"))
    cats = ["use_chip", "category", "state"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                                outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["log_amount", "refund"],
                                  outputCol="features"))
    stages.append(LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    base = train.agg(F.avg("label")).first()[0] or 0.0
    eps = 1e-12

    def logloss(p):
        return -(F.col("label") * F.log(F.greatest(p, F.lit(eps)))
                 + (1 - F.col("label")) * F.log(F.greatest(1 - p, F.lit(eps))))

    losses = scored.agg(F.avg(logloss(F.col("p"))).alias("model_log_loss"),
                        F.avg(logloss(F.lit(base))).alias("base_log_loss")).first()
    band = F.least(F.floor(F.col("p") * 20), F.lit(19)).cast("int")
    return (scored.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("label").cast("bigint").alias("errors"),
                 F.avg("p").alias("mean_predicted"),
                 F.avg("label").alias("observed_rate"))
            .select((F.col("band") * 0.05).alias("p_from"), ((F.col("band") + 1) * 0.05).alias("p_to"),
                    "transactions", "errors", "mean_predicted", "observed_rate",
                    F.lit(float(auc)).alias("holdout_auc"),
                    F.lit(float(losses["model_log_loss"] or math.nan)).alias("model_log_loss"),
                    F.lit(float(losses["base_log_loss"] or math.nan)).alias("base_log_loss"))
            .orderBy("p_from"))


def monthly_revenue_forecast(transactions: DataFrame, mcc: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of net revenue per category code.

    Per code, monthly net revenue over every month from its first to the last
    month of the data (idle months 0) is fitted with a least-squares trend
    ``a + b * t`` from grouped sums; the forecast adds the code's mean residual
    for the calendar month (seasonality) to the trend.
    """
    t = transactions.where(F.col("date").isNotNull() & F.col("mcc").isNotNull())
    idx = (F.year("date") * 12 + F.month("date") - 1).alias("m")
    monthly = t.groupBy("mcc", idx).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("y"))
    last = monthly.agg(F.max("m")).scalar()
    first = monthly.groupBy("mcc").agg(F.min("m").alias("_m0"))
    # Dense month grid per code: bounded by the calendar span.
    grid = (first.select("mcc", "_m0", F.explode(F.sequence("_m0", last)).alias("m"))
            .join(monthly, ["mcc", "m"], "left")
            .withColumn("y", F.coalesce(F.col("y").cast("double"), F.lit(0.0)))
            .withColumn("x", (F.col("m") - F.col("_m0")).cast("double")))
    fit = grid.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den) \
        .otherwise(F.lit(0.0))
    fit = (fit.withColumn("slope", slope)
           .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")))
    season = (grid.join(fit.select("mcc", "slope", "intercept"), "mcc")
              .withColumn("_res", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")))
              .groupBy("mcc", (F.col("m") % 12).alias("moy")).agg(F.avg("_res").alias("seasonal")))
    ahead = (fit.join(first, "mcc")
             .select("mcc", "_m0", "n", "slope", "intercept",
                     F.explode(F.sequence(last + 1, last + horizon)).alias("m")))
    names = mcc.select(F.col("code").alias("mcc"), F.col("description").alias("category"))
    x = (F.col("m") - F.col("_m0")).cast("double")
    return (ahead.withColumn("moy", F.col("m") % 12)
            .join(season, ["mcc", "moy"], "left")
            .join(names, "mcc", "left")
            .select("mcc", "category", (F.floor(F.col("m") / 12)).cast("int").alias("year"),
                    (F.col("m") % 12 + 1).cast("int").alias("month"),
                    (F.col("intercept") + F.col("slope") * x + F.coalesce("seasonal", F.lit(0.0)))
                    .cast(M.SUM).alias("forecast_net_revenue"),
                    F.col("slope").alias("trend_per_month"),
                    F.col("n").alias("history_months"))
            .orderBy("mcc", "year", "month"))
