"""The chance that a bid wins, learned from past bids and calibrated on others."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.timeparse import request_time
from adlens.session import checkpoint_dir

SEED = 7
#: Categories of a bid. Each is hashed into CLASSES classes, which are coded by how often their bids won.
CATEGORIES, CLASSES = ("provincename", "cityname", "adspacetype", "appid", "adplatformproviderid"), 256
#: Scores are grouped to this many decimals for calibration, so at most 1,001 points are fitted.
DECIMALS = 3
#: The price raise whose effect on the chance is reported.
RAISE = 1.1


def bid_examples(log: DataFrame) -> DataFrame:
    """Bids with a price and a known outcome, the session's split and the features' sources."""
    draw = F.pmod(F.xxhash64("sessionid"), F.lit(10))
    split = F.when(draw < 6, "train").when(draw < 8, "calibrate").otherwise("test")
    classes = [F.pmod(F.xxhash64(F.lit(c), c), F.lit(CLASSES)).cast("double").alias(f"{c}_class") for c in CATEGORIES]
    return log.where("isbid = 1 AND bidprice > 0 AND iswin IS NOT NULL").select(
        "sessionid", "appid", "provincename", "adspacetype", F.hour(request_time()).alias("hour"), "bidprice",
        F.coalesce("bidfloor", F.lit(0.0)).alias("bidfloor"), (F.col("iswin") == 1).cast("double").alias("won"), split.alias("split"), *classes,
    )


def _with_prices(bids: DataFrame, price: Column) -> DataFrame:
    return bids.withColumns({
        "log_price": F.log(price), "over_floor": F.log((price + 1) / (F.greatest("bidfloor", F.lit(0.0)) + 1)),
        "hour_or_none": F.coalesce("hour", F.lit(-1)).cast("double"),
    })


class WinModel:
    """Boosted trees, and the step function that turns their scores into chances."""

    def __init__(self, trees: PipelineModel, chances: IsotonicRegressionModel):
        self.trees, self.chances = trees, chances

    def score(self, bids: DataFrame, name: str, price: Column | str = "bidprice") -> DataFrame:
        """``bids`` with the chance of winning at ``price`` in a column ``name``."""
        price = F.col(price) if isinstance(price, str) else price
        scored = self.trees.transform(_with_prices(bids, price)).withColumn("score", vector_to_array("probability")[1])
        return self.chances.transform(scored).select(*bids.columns, F.col("chance").alias(name))


def fit_win_model(bids: DataFrame, trees: int = 20, depth: int = 4) -> WinModel | None:
    """Fit on the bids split off for training, and calibrate on those split off for it; None if either lacks wins or losses."""
    outcomes = bids.where("split <> 'test'").groupBy("split").agg(F.count_distinct("won").alias("n")).where("n = 2").count()
    if outcomes < 2:
        return None
    classes = [f"{c}_class" for c in CATEGORIES]
    codes, rates = [f"{c}_code" for c in CATEGORIES], [f"{c}_rate" for c in CATEGORIES]
    stages = [
        TargetEncoder(inputCols=classes, outputCols=codes, labelCol="won", targetType="binary", smoothing=50.0, handleInvalid="keep"),
        # Codes are marked as categories; what a sum returns is a plain number, which trees can split anywhere.
        SQLTransformer(statement=f"SELECT *, {', '.join(f'{c} + 0 AS {r}' for c, r in zip(codes, rates))} FROM __THIS__"),
        VectorAssembler(inputCols=[*rates, "log_price", "over_floor", "hour_or_none"], outputCol="features"),
        GBTClassifier(labelCol="won", maxIter=trees, maxDepth=depth, stepSize=0.2, subsamplingRate=0.7, minInstancesPerNode=20, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(_with_prices(bids.where("split = 'train'"), F.col("bidprice")))
    scored = model.transform(_with_prices(bids.where("split = 'calibrate'"), F.col("bidprice")))
    points = scored.groupBy(F.round(vector_to_array("probability")[1], DECIMALS).alias("score")).agg(
        F.avg("won").alias("won"), F.count("*").cast("double").alias("n"))
    steps = IsotonicRegression(featuresCol="score", labelCol="won", weightCol="n", predictionCol="chance").fit(points)
    return WinModel(model, steps)


def win_chances(log: DataFrame) -> DataFrame:
    """Every bid with its chance of winning, and the chance had its price been a tenth higher.

    ``split`` says whether a bid trained the model, calibrated it or was held out
    (``test``); see :func:`win_metrics`. A log without both wins and losses gives no rows.
    """
    checkpoint_dir(log.sparkSession)
    bids = bid_examples(log).checkpoint(eager=True)
    model = fit_win_model(bids)
    if model is None:
        scored = bids.where("false").withColumns({"win_chance": F.lit(0.0), "raised_chance": F.lit(0.0)})
    else:
        scored = model.score(model.score(bids, "win_chance"), "raised_chance", F.col("bidprice") * RAISE)
        # A higher price loses no bid that a lower one wins; where the trees say so, it is noise.
        scored = scored.withColumn("raised_chance", F.greatest("win_chance", "raised_chance"))
    return scored.select("sessionid", "appid", "provincename", "adspacetype", "hour", "bidprice", "won", "win_chance", "raised_chance", "split")


def win_metrics(scored: DataFrame) -> dict[str, float]:
    """Held-out log loss beside that of always giving the base rate, and the mean calibration error over tenths."""
    test = scored.where("split = 'test'")
    base = scored.where("split <> 'test'").agg(F.avg("won")).first()[0]
    within = lambda p: F.least(F.greatest(p, F.lit(1e-3)), F.lit(1 - 1e-3))
    loss = lambda p: F.avg(-(F.col("won") * F.log(within(p)) + (1 - F.col("won")) * F.log(1 - within(p))))
    losses = test.agg(loss(F.col("win_chance")).alias("log_loss"), loss(F.lit(base)).alias("base_log_loss")).first().asDict()
    tenths = test.groupBy(F.floor(F.col("win_chance") * 10)).agg(F.count("*").alias("n"), F.abs(F.avg("won") - F.avg("win_chance")).alias("gap"))
    return losses | {"calibration_error": tenths.agg(F.sum(F.col("n") * F.col("gap")) / F.sum("n")).first()[0]}
