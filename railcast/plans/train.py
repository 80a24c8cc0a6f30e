"""Training plans: encoders, search, refit, evaluation and model files."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.operators import features, model, refine, search
from railcast.operators.stages import materialize
from railcast.plans import common
from railcast.plans.refine import TRAINING_TABLE_SQL, labelled_examples, training_table
from railcast.session import shared_dir
from railcast.sources.store import path_exists
from railcast.sources.tables import Tables

SCORED_SPLITS = ("train", "test", "validation")
#: Settings of the quick model used when a plan needs some fitted model.
DEFAULT_MODEL = {"family": "linear", "regParam": 0.1}
DEFAULT_ROUNDS = 20


class Prepared(NamedTuple):
    labelled: DataFrame
    encoders: PipelineModel
    encoded: DataFrame

    def split(self, name: str) -> DataFrame:
        return self.encoded.filter(F.col("split") == name)


def encode(labelled: DataFrame) -> Prepared:
    """Labelled examples, encoders fitted on train only, and every row encoded."""
    encoders = features.encoder_pipeline().fit(labelled.filter(F.col("split") == "train"))
    encoded = materialize(encoders.transform(labelled).select(
        "shuffle_rank", "split", "label", "features"))
    return Prepared(labelled, encoders, encoded)


def prepare(spark: SparkSession, folder: str) -> Prepared:
    """The stored history, split and encoded."""
    return encode(labelled_examples(spark, folder))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    return features.standardize_stats(training_table(spark, folder))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return features.vocabulary(training_table(spark, folder))


def quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    return features.quantile_cuts(training_table(spark, folder))


def geo_cross(spark: SparkSession, folder: str) -> DataFrame:
    return features.geo_cross_table(training_table(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Label and assembled feature vector of every example, numbered by shuffle rank."""
    labelled = labelled_examples(spark, folder)
    encoders = features.encoder_pipeline().fit(labelled)
    return encoders.transform(labelled).select(
        F.col("shuffle_rank").alias("row_id"), "label", "features")


def fit_default(prep: Prepared, settings: dict = DEFAULT_MODEL, rounds: int = DEFAULT_ROUNDS):
    return model.fit(settings, rounds, prep.split("train"))


def score_splits(fitted, encoded: DataFrame) -> DataFrame:
    return fitted.transform(encoded.filter(F.col("split").isin(*SCORED_SPLITS)))


def train_regressor(spark: SparkSession, folder: str, settings: dict | None = None,
                    rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Fit one regressor on the encoded train split; errors per split."""
    prep = prepare(spark, folder)
    fitted = fit_default(prep, settings or DEFAULT_MODEL, rounds)
    return model.evaluate(score_splits(fitted, prep.encoded))


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    return train_regressor(spark, folder)


def tune_regressor(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Resumable search for the settings with the smallest validation error; one row per trial."""
    prep = prepare(spark, folder)
    trials = search.finished_trials(search.search(spark, prep.split("train"), prep.split("validation"),
                                                  out or shared_dir(spark, "trials")))
    return trials.select("trial_id", "settings", "val_mae")


def best_trials(spark: SparkSession, folder: str, k: int = 2, out: str | None = None) -> DataFrame:
    """The ``k`` trials of the search with the smallest validation error."""
    return model.best_trials(tune_regressor(spark, folder, out), k).select("rank", "trial_id", "val_mae")


def prepare_once(spark: SparkSession, folder: str, out: str) -> tuple[PipelineModel, DataFrame]:
    """Encoders and encoded examples of a search: made by its first run, read again by later ones."""
    log, schema = f"{out}/inputs", "encoders string, examples string"
    noted = search.entries(spark, log, schema)
    if not noted:
        prep, name = prepare(spark, folder), uuid.uuid4().hex
        prep.encoders.save(f"{out}/encoders-{name}")
        prep.encoded.write.parquet(f"{out}/examples-{name}")
        noted = [search.append(spark, log, schema, (f"{out}/encoders-{name}", f"{out}/examples-{name}"))]
    return PipelineModel.load(noted[0].encoders), spark.read.parquet(noted[0].examples)


def search_delay_model(spark: SparkSession, folder: str, out: str | None = None,
                       **options: object) -> DataFrame:
    """Search for the best delay model; one row per trial and rung it trained in.

    Everything is kept under ``out``.  Called again with the same ``out``, after
    a stop or not, it goes on from there and repeats no finished rung.  The best
    trial's model is saved together with its encoders; the table ``best`` under
    ``out`` names its place.  ``options`` are those of ``search.search``.
    """
    out = out or shared_dir(spark, "search")
    encoders, examples = prepare_once(spark, folder, out)
    train, validation = (examples.filter(F.col("split") == name) for name in ("train", "validation"))
    rungs = search.search(spark, train, validation, out, **options)
    best = model.best_trials(search.finished_trials(rungs), 1).first()
    log, schema = f"{out}/best", "trial_id string, model string"
    if best and best.trial_id not in {r.trial_id for r in search.entries(spark, log, schema)}:
        path = f"{out}/model-{uuid.uuid4().hex}"
        model.full_model(encoders, search.trained_model(spark, train, out, best.trial_id)).save(path)
        search.append(spark, log, schema, (best.trial_id, path))
    return rungs


def _best_settings(trials: DataFrame) -> dict:
    best = model.best_trials(trials, 1).first()
    return json.loads(best["settings"]) if best else {"family": "trees"}


def search_and_refit(spark: SparkSession, prep: Prepared, out: str) -> tuple[PipelineModel, DataFrame]:
    """Search settings and refit the best with early stopping, on features that are put into bins once.

    The trial log lies under ``out``; returns the model and one row per round of the refit.
    """
    train, validation = prep.split("train"), prep.split("validation")
    data = model.put_into_bins(train, validation)
    trials = search.finished_trials(search.search(spark, train, validation, out, data=data))
    found = model.refit_best(spark, _best_settings(trials), data, validation)
    data.blocks.unpersist()
    return found


def refit_best(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Refit the best trial with early stopping; one row per round run."""
    return search_and_refit(spark, prepare(spark, folder), out or shared_dir(spark, "trials"))[1]


def save_default_model(spark: SparkSession, folder: str, path: str | None = None) -> str:
    """Fit encoders and the quick model on the train split and save them as one unit."""
    prep = prepare(spark, folder)
    path = path or shared_dir(spark, "model")
    model.save_model(model.full_model(prep.encoders, fit_default(prep)), path)
    return path


def model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Scores of the test split before saving and after reloading."""
    prep = prepare(spark, folder)
    full = model.full_model(prep.encoders, fit_default(prep))
    path = path or shared_dir(spark, "model")
    model.save_model(full, path)
    test = prep.labelled.filter(F.col("split") == "test")
    before = full.transform(test).select(F.col("shuffle_rank").alias("row_id"),
                                         F.col("prediction").alias("before"))
    after = model.load_model(path).transform(test).select(
        F.col("shuffle_rank").alias("row_id"), F.col("prediction").alias("after"))
    return before.join(after, "row_id")


def prediction_sample(spark: SparkSession, folder: str, n: int = 512) -> DataFrame:
    """The first ``n`` test rows in shuffle order, label beside prediction."""
    prep = prepare(spark, folder)
    fitted = fit_default(prep)
    first = prep.split("test").orderBy("shuffle_rank").limit(n)
    return fitted.transform(first).select(F.col("shuffle_rank").alias("row_id"), "label",
                                          "prediction")


def train_and_save(spark: SparkSession, prep: Prepared, out: str) -> PipelineModel:
    """Search settings, refit the best with early stopping, and save it with its encoders.

    The trial log and the model lie under ``out``; returns the model loaded from there.
    """
    fitted, _ = search_and_refit(spark, prep, f"{out}/trials")
    model.save_model(model.full_model(prep.encoders, fitted), f"{out}/model")
    return model.load_model(f"{out}/model")


def train_delay_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train job: encoders on train, search, early-stopped refit, save; errors per split."""
    prep = prepare(spark, folder)
    trained = train_and_save(spark, prep, out or shared_dir(spark, "train_job"))
    return model.evaluate(score_splits(trained, prep.labelled))


def mean_error(scored: DataFrame, name: str) -> DataFrame:
    """Mean absolute error of the predictions per value of the column ``name``."""
    return scored.groupBy(name).agg(model.exact_mean(F.abs(F.col("prediction") - F.col("time_diff"))).alias("mae"))


def exchange_features(examples: DataFrame, names: list[str], seed: int) -> DataFrame:
    """``examples`` once unchanged and once per feature with that feature's values exchanged.

    ``shuffled`` names the exchanged feature; it is null in the unchanged rows.
    ``examples`` are numbered without gaps in a random order (``shuffle_rank``).
    Each feature takes its values from the row a random distance further on in
    that order, so every value is used once and nulls move like values.
    """
    first, count = examples.agg(F.min("shuffle_rank"), F.count(F.lit(1))).first()
    draw = random.Random(seed)
    moves = [(name, draw.randrange(1, count) if count > 1 else 0) for name in names]
    move = F.explode(F.array(*[F.struct(F.lit(name).alias("shuffled"), F.lit(far).alias("far")) for name, far in moves]))
    position = F.col("shuffle_rank") - F.lit(first)
    asked = examples.select("*", move.alias("move")).select(*examples.columns, "move.*").withColumn("_giver", F.pmod(position + F.col("far"), F.lit(max(count or 0, 1))))
    givers = examples.select(position.alias("_giver"), F.struct(*names).alias("_given"))
    changed = asked.join(givers, "_giver").withColumns({
        name: F.when(F.col("shuffled") == name, F.col(f"_given.{name}")).otherwise(F.col(name)) for name in names})
    return examples.withColumn("shuffled", F.lit(None).cast("string")).unionByName(
        changed.select(*examples.columns, "shuffled"))


def delay_drivers(spark: SparkSession, folder: str, out: str | None = None, seed: int = 7) -> DataFrame:
    """How much worse the delay model gets on the test split without the help of each feature.

    A model that ``train_delay_model`` saved under ``out`` is used as it is;
    without one, that job runs first.  The help of a feature is taken away by
    exchanging its values at random among the test rows.
    """
    out = out or shared_dir(spark, "train_job")
    if path_exists(spark, f"{out}/model/metadata/_SUCCESS"):
        labelled, trained = labelled_examples(spark, folder), model.load_model(f"{out}/model")
    else:
        prep = prepare(spark, folder)
        labelled, trained = prep.labelled, train_and_save(spark, prep, out)
    names = [name for name in refine.EXAMPLE_COLUMNS if name != "time_diff"]
    changed = exchange_features(labelled.filter(F.col("split") == "test"), names, seed)
    errors = materialize(mean_error(trained.transform(changed), "shuffled"))
    whole = errors.filter(F.col("shuffled").isNull()).select("mae")
    return (errors.filter(F.col("shuffled").isNotNull())
            .select(F.col("shuffled").alias("feature"), F.col("mae").alias("shuffled_mae"))
            .withColumn("mae", F.lit(whole.first()[0] if not whole.isEmpty() else None).cast("double"))
            .select("feature", "mae", "shuffled_mae", (F.col("shuffled_mae") - F.col("mae")).alias("loss")))


#: First days of the weeks that a backtest predicts.
TEST_WEEKS = tuple(dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc) for day in (8, 15, 22))


def backtest_delay_model(spark: SparkSession, folder: str, weeks: tuple[dt.datetime, ...] = TEST_WEEKS,
                         out: str | None = None) -> DataFrame:
    """Train on the time before each week, predict the week, and compare with the plain mean delay.

    Nothing of a week or after it takes part in its training: encoders, search
    and refit see earlier arrivals only.  Weeks without earlier arrivals or
    without their own are left out.
    """
    out = out or shared_dir(spark, "backtest")
    t = Tables(spark, folder)
    events = materialize(refine.enrich_events(t.arrival_log, common.pairs(spark, folder), t.station_places,
                                              t.weather_hours).rows.select(*refine.EXAMPLE_COLUMNS, "actual_time"))
    results = []
    for start in weeks:
        when = F.col("actual_time")
        past = events.filter(when < F.lit(start)).drop("actual_time")
        week = events.filter((when >= F.lit(start)) & (when < F.lit(start + dt.timedelta(days=7))))
        if past.isEmpty() or week.isEmpty():
            continue
        rows, mean = past.agg(F.count(F.lit(1)), model.exact_mean(F.col("time_diff"))).first()
        trained = train_and_save(spark, encode(refine.split_dataset(past)), f"{out}/{start:%Y-%m-%d}")
        error = {"mean_mae": F.lit(mean), "model_mae": F.col("prediction")}
        results.append(trained.transform(week).groupBy(
            F.lit(start).alias("week_start"), F.lit(rows).cast("long").alias("train_rows")).agg(
            F.count(F.lit(1)).alias("test_rows"),
            *[model.exact_mean(F.abs(F.col("time_diff") - value)).alias(name) for name, value in error.items()]))
    if not results:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    return reduce(DataFrame.unionByName, results)


BACKTEST_SCHEMA = "week_start timestamp, train_rows long, test_rows long, mean_mae double, model_mae double"


def delay_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Stored delays per line, weekday and half-hour slot: what the model learns to reproduce."""
    return training_table(spark, folder).groupBy("line", "day", "time").agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("time_diff").alias("mean_delay"),
        F.percentile("time_diff", F.lit(0.5)).alias("median_delay"),
        F.percentile("time_diff", F.lit(0.9)).alias("p90_delay"))


DELAY_BY_SLOT_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL})
SELECT line, day, time, count(*) AS arrivals, avg(time_diff) AS mean_delay,
       quantile_cont(time_diff, 0.5) AS median_delay, quantile_cont(time_diff, 0.9) AS p90_delay
FROM t GROUP BY line, day, time
"""

STANDARDIZE_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
s AS (
  SELECT 'crowding' AS feature, avg(crowding) AS mean, stddev_pop(crowding) AS std FROM t
  UNION ALL SELECT 'status_severity', avg(status_severity), stddev_pop(status_severity) FROM t
  UNION ALL SELECT 'app_temperature', avg(app_temperature), stddev_pop(app_temperature) FROM t
  UNION ALL SELECT 'precipitation', avg(precipitation), stddev_pop(precipitation) FROM t
)
SELECT feature, mean, std, greatest(std, 1e-7) AS divisor FROM s
"""

ONE_HOT_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
c AS (
  SELECT 'station' AS feature, station AS value, count(*) AS count, NULL::INTEGER AS num
  FROM t WHERE station IS NOT NULL GROUP BY station
  UNION ALL SELECT 'line', line, count(*), NULL FROM t WHERE line IS NOT NULL GROUP BY line
  UNION ALL SELECT 'time', time, count(*), NULL FROM t WHERE time IS NOT NULL GROUP BY time
  UNION ALL SELECT 'day', CAST(day AS VARCHAR), count(*), day FROM t
  WHERE day IS NOT NULL GROUP BY day
)
SELECT feature, value, count,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, num, value)
            AS INTEGER) AS index
FROM c
"""

QUANTILE_BINS_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}),
v AS (
  SELECT 'latitude' AS feature, latitude AS v FROM t WHERE latitude IS NOT NULL
  UNION ALL SELECT 'longitude', longitude FROM t WHERE longitude IS NOT NULL
), c AS (
  SELECT feature, v, count(*) AS cnt FROM v GROUP BY feature, v
), cum AS (
  SELECT feature, v, cnt, sum(cnt) OVER (PARTITION BY feature ORDER BY v) AS cum,
         sum(cnt) OVER (PARTITION BY feature) AS n
  FROM c
), cuts AS (
  SELECT DISTINCT feature, v FROM cum, range(1, 8) k(k)
  WHERE cum * 8 >= k * n AND (cum - cnt) * 8 < k * n
)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY v) AS INTEGER) AS cut_index,
       v AS cut
FROM cuts
"""
