"""Learned reports: click propensity, device segments and automated-traffic flags.

All three build their features with DataFrame aggregations and fit Spark ML
estimators, which train with distributed passes over the data (tree
aggregation for logistic regression, per-task partial sums for k-means).
Categorical values are hashed into a fixed-width vector, so no dictionary of
app ids or regions is collected on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.devices import device_id, slot_tag
from adlens.functions.metrics import effective
from adlens.functions.timeparse import request_time
from adlens.session import checkpoint_dir

HASH_FEATURES = 1 << 14
SEED = 7


def _held_out(key: str, test_share: float) -> Column:
    """Deterministic split by key, so every row of a key lands on the same side."""
    return (F.abs(F.xxhash64(F.col(key))) % 1000) < int(test_share * 1000)


# ---------------------------------------------------------------- click propensity

def impression_examples(log: DataFrame) -> DataFrame:
    """Effective impressions with ``label`` 1 when an effective click follows in the same session.

    A click follows an impression when its request time is not earlier; when
    either time does not parse, any click in the session counts. Sessions are
    reduced to one row (click count, latest click time) before the join.
    """
    clicks = (
        log.where((F.col("requestmode") == 3) & effective())
        .groupBy("sessionid")
        .agg(F.count("*").alias("clicks"), F.max(request_time()).alias("last_click"))
    )
    shown = log.where((F.col("requestmode") == 2) & effective()).select(
        "sessionid", "appid", "provincename", "adspacetype", "client", "devicetype", "networkmannername",
        "ispname", request_time().alias("shown_at"), F.coalesce("adprice", F.lit(0.0)).alias("adprice"),
    ).withColumn("hour", F.hour("shown_at"))
    followed = F.col("clicks").isNotNull() & (
        F.col("shown_at").isNull() | F.col("last_click").isNull() | (F.col("last_click") >= F.col("shown_at"))
    )
    return (
        shown.join(clicks, "sessionid", "left")
        .withColumn("label", F.when(followed, 1.0).otherwise(0.0))
        .drop("clicks", "last_click", "shown_at")
    )


_CLICK_INPUTS = ["appid", "provincename", "adspacetype", "client", "devicetype", "networkmannername", "ispname", "hour"]


def click_propensity(log: DataFrame, test_share: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Fit a logistic model of click given impression features and score every impression.

    ``split`` says whether a row trained the model; see :func:`click_metrics`.
    """
    text = ("adspacetype", "client", "devicetype")
    examples = impression_examples(log).withColumns({
        "split": F.when(_held_out("sessionid", test_share), "test").otherwise("train"),
        "hour": F.coalesce(F.col("hour").cast("string"), F.lit("none")),
        "log_price": F.log1p(F.greatest(F.col("adprice"), F.lit(0.0))),
        **{c: F.col(c).cast("string") for c in text},
    })
    hasher = FeatureHasher(inputCols=_CLICK_INPUTS, outputCol="cat", numFeatures=HASH_FEATURES)
    assembler = VectorAssembler(inputCols=["cat", "log_price"], outputCol="features")
    lr = LogisticRegression(regParam=reg, elasticNetParam=0.0, maxIter=25, standardization=False)
    model = Pipeline(stages=[hasher, assembler, lr]).fit(examples.where("split = 'train'"))
    return model.transform(examples).select(
        "sessionid", "appid", "provincename", F.col("adspacetype").cast("int").alias("adspacetype"), "label",
        vector_to_array("probability")[1].alias("click_probability"), "split",
    )


def click_metrics(scored: DataFrame) -> dict[str, float]:
    """Held-out area under the ROC curve and log loss, beside the loss of always giving the training click rate."""
    test = scored.where("split = 'test'")
    eps = 1e-9
    base = min(max(scored.where("split = 'train'").agg(F.avg("label")).first()[0] or 0.0, eps), 1 - eps)

    def loss(p: Column) -> Column:
        return F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))

    p = F.least(F.greatest("click_probability", F.lit(eps)), F.lit(1 - eps))
    losses = test.agg(loss(p).alias("log_loss"), loss(F.lit(base)).alias("base_log_loss"), F.count("*").alias("test_rows")).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="click_probability", labelCol="label").evaluate(test)
    return {"auc": auc, "base_rate": base, **losses.asDict()}


# ---------------------------------------------------------------- device segments

#: What a device's records are shared out over, each into this many hashed classes.
MIX_COLUMNS, MIX_CLASSES = ("tag", "appid", "provincename"), 16


def device_features(log: DataFrame) -> DataFrame:
    """Per device: records, apps, provinces, main tag and province, and ``mix``.

    ``mix`` holds the shares of its records by ad-slot tag, app and province.
    Values are hashed into a fixed number of classes, so one aggregation makes
    all features however many apps or tags the log holds.
    """
    tagged = log.select(device_id().alias("device_id"), F.coalesce(slot_tag(), F.lit("none")).alias("tag"), "appid", "provincename")
    shares = [
        (F.count_if(F.pmod(F.xxhash64(column), F.lit(MIX_CLASSES)) == n) / F.count("*"))
        for column in MIX_COLUMNS for n in range(MIX_CLASSES)
    ]
    return tagged.where("device_id IS NOT NULL").groupBy("device_id").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(F.nullif("appid", F.lit(""))).alias("apps"),
        F.approx_count_distinct("provincename").alias("provinces"),
        F.mode("tag", True).alias("main_tag"),
        F.mode("provincename", True).alias("main_province"),
        F.array(*shares).alias("mix"),
    )


def device_segments(log: DataFrame, k: int = 6) -> DataFrame:
    """Cluster devices by the mix of their ad-slot tags, apps and provinces, and by volume, with k-means."""
    features = device_features(log).withColumn("mix", array_to_vector("mix")).withColumn("volume", F.log10("rows"))
    assembler = VectorAssembler(inputCols=["volume", "mix"], outputCol="features")
    kmeans = KMeans(k=k, seed=SEED, maxIter=30, featuresCol="features", predictionCol="segment")
    segmented = Pipeline(stages=[assembler, kmeans]).fit(features).transform(features)
    return segmented.select("device_id", "segment", "rows", "apps", "provinces", "main_tag", "main_province")


# ---------------------------------------------------------------- automated traffic



def traffic_features(log: DataFrame) -> DataFrame:
    """Per device: volume, addresses, apps and regions, active hours, and how it reuses addresses.

    Distinct values are counted with mergeable sketches (about 2 % error), so
    all features come from one aggregation with one shuffled row per device and
    task.
    """
    hour = F.date_trunc("hour", request_time())
    known = log.withColumn("device_id", device_id()).where(F.col("device_id").isNotNull())
    per_device = known.groupBy("device_id").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(F.when(F.col("ip") != "", F.col("ip")), 0.02).alias("ips"),
        F.approx_count_distinct(F.when(F.col("appid") != "", F.col("appid")), 0.02).alias("apps"),
        F.approx_count_distinct("provincename", 0.02).alias("provinces"),
        F.approx_count_distinct(hour, 0.02).alias("active_hours"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour(hour)))).alias("hours_of_day"),
    )
    return per_device.select(
        "*",
        F.log(F.col("rows") / F.greatest(F.col("ips"), F.lit(1))).alias("log_rows_per_ip"),
        F.log(F.col("rows") / F.greatest(F.col("active_hours"), F.lit(1))).alias("log_rows_per_hour"),
    )


# What a device's score weighs: reuse of addresses most, bursts within an hour less.
BOT_WEIGHTS = {"log_rows_per_ip": 1.0, "log_rows_per_hour": 0.25}
# Inter-decile range of a normal distribution in standard deviations.
_DECILE_SPREAD = 2.5631


def bot_devices(log: DataFrame, threshold: float = 5.0, min_scale: float = 0.4) -> DataFrame:
    """Flag devices that send many records from the same addresses.

    A person's phone changes networks, so its addresses grow with its records;
    an automated sender keeps its address, however little it sends. For each
    feature the median and the 10th-90th percentile spread over all devices are
    estimated with mergeable quantile sketches. A device's score is the weighted
    sum of its robust z-scores, and devices above ``threshold`` are flagged.
    ``min_scale`` keeps a feature that barely varies from dominating: with it,
    about eight records from one address are needed where others never reuse
    one. A log without devices gives no rows.
    """
    checkpoint_dir(log.sparkSession)
    features = traffic_features(log).checkpoint(eager=True)
    q = features.agg(*[
        F.percentile_approx(c, [0.1, 0.5, 0.9], 10_000).alias(c) for c in BOT_WEIGHTS
    ]).first()
    score = F.lit(0.0)
    for c, weight in BOT_WEIGHTS.items():
        low, mid, high = (float(v) for v in q[c] or (0, 0, 0))
        scale = max((high - low) / _DECILE_SPREAD, min_scale)
        score += weight * (F.col(c) - F.lit(mid)) / F.lit(scale)
    return features.select(
        "device_id", "rows", "ips", "apps", "provinces", "active_hours", "hours_of_day", score.alias("bot_score"),
    ).withColumn("is_bot", F.col("bot_score") > threshold)
