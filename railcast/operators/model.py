"""Delay regressors on MLlib: fit, refit, evaluate, save and score.

Boosted models grow tree by tree and can go on from trees that were grown
before.  What they learn from and how they are judged is summed up exactly, so
stopping and going on gives the same trees as growing them at one go.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railcast.functions.names import truncate_seconds
from railcast.operators import trees

#: After so many rounds the sums of all trees so far are kept, not computed again.
KEEP_SUMS_EVERY = 5
REFIT_ROUNDS = 50
PATIENCE = 2


def regressor(settings: dict, rounds: int) -> LinearRegression:
    """A linear regressor of ``label`` on ``features`` minimising squared error.

    It iterates at most ``rounds`` times and takes any number of features.
    """
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                            maxIter=rounds, regParam=float(settings.get("regParam", 0.0)),
                            elasticNetParam=float(settings.get("elasticNetParam", 0.0)), solver="l-bfgs")


class Grown(NamedTuple):
    """Trees of a boosted model, oldest first, and its errors on the validation rows.

    ``losses`` has the squared error after each new round; ``mae`` is the
    absolute error after the last.
    """

    trees: list
    losses: list[float]
    mae: float | None


class Boosted(NamedTuple):
    """A boosted model, the validation errors after each round, and the round it keeps."""

    model: PipelineModel
    losses: list[float]
    best: int


def exact_mean(value: Column) -> Column:
    """Mean of ``value``, to the millionth: the same in whatever order rows are added up."""
    return F.avg(F.round(value, 6).cast("decimal(28,6)")).cast("double")


def middle_label(train: DataFrame) -> float:
    """Median label in whole seconds, where boosting starts."""
    return float(train.agg(F.percentile(F.round("label"), F.lit(0.5))).first()[0] or 0.0)


def put_into_bins(train: DataFrame, validation: DataFrame | None) -> trees.Binned:
    """Both tables' rows in bins, for any number of boosted models that start at the median label."""
    return trees.put_into_bins(train, validation, middle_label(train))


def grow(train: DataFrame | trees.Binned, settings: dict, start: float, grown: list, rounds: int,
         validation: DataFrame | None = None, patience: int | None = None,
         lowest: float = float("inf")) -> Grown:
    """Add trees to ``grown`` until there are ``rounds``.

    Each tree fits what the earlier ones leave of the labels, cut to ``clip``
    seconds, so that the few very long delays don't pull all predictions up and
    the absolute error stays small.  With ``validation`` rows it stops after
    ``patience`` rounds without a squared error there below ``lowest`` and below
    those of the rounds before.  ``train`` may hold both tables' rows in bins.
    """
    step, clip = float(settings.get("stepSize", 0.3)), float(settings.get("clip", 60.0))
    depth = int(settings.get("maxDepth", 3))
    data = train if isinstance(train, trees.Binned) else trees.put_into_bins(train, validation, start)
    before, grown, losses, stale = len(grown), list(grown), [], 0
    # Sums of the first ``summed`` trees are kept; those of later trees are added in each pass.
    blocks, summed, kept = data.blocks, 0, []
    while True:
        if len(grown) - summed >= KEEP_SUMS_EVERY:
            blocks, summed = trees.add_trees(blocks, data.bins, grown[summed:], step).persist(), len(grown)
            kept.append(blocks)
        sums_of = partial(trees.add_up, blocks, data.bins, grown[summed:], step, clip)
        sums = sums_of(trees.EMPTY, [0])
        while len(kept) > 1:  # This pass has filled the newest, which needs the older no more.
            kept.pop(0).unpersist()
        if validation is not None and len(grown) > before:
            losses.append(float("inf") if sums.squared is None else sums.squared)
            lowest, stale = (losses[-1], 0) if losses[-1] < lowest else (lowest, stale + 1)
        if len(grown) >= rounds or stale == patience:
            break
        grown.append(trees.grow_tree(sums.bins, depth, data.bins, sums_of))
    for frame in kept if data is train else [*kept, data.blocks]:
        frame.unpersist()
    return Grown(grown, losses, sums.absolute)


def ensemble(settings: dict, start: float, grown: list) -> PipelineModel:
    """The boosted model that the trees ``grown`` make up."""
    return PipelineModel(stages=[trees.BoostedTrees.of(start, float(settings.get("stepSize", 0.3)), grown)])


def boost(train: DataFrame | trees.Binned, settings: dict, rounds: int, validation: DataFrame | None = None,
          patience: int = PATIENCE) -> Boosted:
    """Boost small trees from the median label, one round at a time.

    With ``validation`` rows, training stops after ``patience`` rounds without a
    lower squared error there, and the trees up to the best round are kept.
    ``train`` may hold both tables' rows in bins.
    """
    start = train.start if isinstance(train, trees.Binned) else middle_label(train)
    grown = grow(train, settings, start, [], rounds, validation, patience)
    best = grown.losses.index(min(grown.losses)) + 1 if grown.losses else len(grown.trees)
    return Boosted(ensemble(settings, start, grown.trees[:best]), grown.losses, best)


def fit(settings: dict, rounds: int, train: DataFrame) -> Model:
    """Fit the model family that ``settings`` name."""
    if settings.get("family") == "trees":
        return boost(train, settings, rounds).model
    return regressor(settings, rounds).fit(train)


def evaluate(scored: DataFrame, split_col: str = "split") -> DataFrame:
    """Rows, MSE and MAE of predictions against labels, per split."""
    ok = scored.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    err = F.col("prediction") - F.col("label")
    return ok.groupBy(split_col).agg(F.count(F.lit(1)).alias("rows"),
                                     F.avg(err * err).alias("mse"),
                                     F.avg(F.abs(err)).alias("mae"))


def mean_baseline(train: DataFrame, scored: DataFrame) -> DataFrame:
    """Errors of predicting the training mean label for every scored row."""
    mean = train.agg(F.avg("label")).first()[0]
    return evaluate(scored.withColumn("prediction", F.lit(mean).cast("double")))


def best_trials(trials: DataFrame, k: int = 2) -> DataFrame:
    """The k trials with the smallest validation MAE (ties by trial id)."""
    ranked = trials.filter(F.col("val_mae").isNotNull())
    w = Window.orderBy(F.col("val_mae"), F.col("trial_id"))
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("rank", "trial_id", "val_mae", "settings"))


def refit_best(spark: SparkSession, settings: dict, train: DataFrame | trees.Binned, validation: DataFrame,
               max_rounds: int = REFIT_ROUNDS, patience: int = PATIENCE):
    """Refit with a larger budget and early stopping; returns (model, rounds table)."""
    boosted = boost(train, settings, max_rounds, validation, patience)
    rounds = spark.createDataFrame(
        [(i, v, i == boosted.best) for i, v in enumerate(boosted.losses, start=1)],
        "round int, val_mse double, kept boolean")
    return boosted.model, rounds


def full_model(encoders: PipelineModel, model) -> PipelineModel:
    """Encoders and regressor as one unit that scores raw example rows."""
    return PipelineModel(stages=[*encoders.stages, *getattr(model, "stages", [model])])


def save_model(pipeline: PipelineModel, path: str) -> None:
    pipeline.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_delay(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score feature rows: ``raw`` score and ``delay`` truncated toward zero."""
    scored = model.transform(features)
    return scored.withColumn("raw", F.col("prediction").cast("double")).withColumn(
        "delay", truncate_seconds(F.col("raw")).cast("int"))
