"""Encoders and regressors on a planted signal (made-up examples)."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from railcast.operators import features, model, refine, trees
from railcast.plans import train


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        station = rng.choice(["Oak", "Elm", "Ash", "Fir"])
        crowd = rng.random()
        delay = 100 * crowd + {"Oak": 40, "Elm": -20, "Ash": 0, "Fir": 10}[station] + rng.gauss(0, 5)
        rows.append((station, rng.choice(["l1", "l2"]), crowd, 9.0 + rng.random(), delay,
                     48.0 + rng.random(), 11.0 + rng.random(), rng.gauss(5, 2), None,
                     rng.randint(1, 7), rng.choice(["08:00:00", "08:30:00"])))
    df = spark.createDataFrame(rows, "station string, line string, crowding double, "
                               "status_severity double, time_diff double, latitude double, "
                               "longitude double, app_temperature double, precipitation double, "
                               "day int, time string")
    return refine.split_dataset(df)


def test_vocabulary_unseen_goes_to_slot_zero(spark, examples):
    train = examples.filter(F.col("split") == "train")
    vocab = features.VocabularyIndexer(inputCols=["station"]).fit(train)
    probe = spark.createDataFrame([("Oak",), ("Nowhere",), (None,)], "station string")
    got = [r.station_idx for r in vocab.transform(probe).collect()]
    assert got[1] == 0.0 and got[2] == 0.0 and got[0] >= 1.0


def test_quantile_cuts_and_bins(spark):
    df = spark.createDataFrame([(float(v), 0.0) for v in [1, 1, 2, 3, 4, 5, 6, 7, 8, 8]],
                               "latitude double, longitude double")
    cuts = {r.cut_index: r.cut for r in features.quantile_cuts(df).collect()
            if r.feature == "latitude"}
    # Cut k needs at least k*10/8 of the 10 values at or below it.
    assert list(cuts.values()) == [1.0, 2.0, 3.0, 4.0, 6.0, 7.0, 8.0]
    probe = spark.createDataFrame([(2.0,), (1.0,), (100.0,)], "v double")
    bins = [r[0] for r in probe.select(features.bin_of(F.col("v"), list(cuts.values()))).collect()]
    assert bins == [2, 1, len(cuts)]


def test_quantile_cuts_equal_those_of_sorted_values(spark):
    rng = random.Random(8)
    near = [0.5 + i * 2.0 ** -50 for i in range(9)]
    values = [rng.choice([rng.gauss(0, 1), rng.choice(near), -1e9, 1e12, 0.25]) for _ in range(400)]
    rows = [(v, v if i < 3 else None) for i, v in enumerate(values)]
    got = features.quantile_cuts(spark.createDataFrame(rows, "latitude double, longitude double")).collect()
    for feature, known in (("latitude", sorted(values)), ("longitude", sorted(values[:3]))):
        cuts = sorted({known[-(-k * len(known) // 8) - 1] for k in range(1, 8)})
        assert [r.cut for r in got if r.feature == feature] == cuts
    empty = spark.createDataFrame([(None, None)], "latitude double, longitude double")
    assert features.quantile_cuts(empty).count() == 0


def test_model_beats_mean_and_survives_reload(spark, examples, out_dir):
    train = examples.filter(F.col("split") == "train")
    encoders = features.encoder_pipeline().fit(train)
    encoded = encoders.transform(examples)
    fitted = model.regressor({"family": "linear"}, 50).fit(encoded.filter(F.col("split") == "train"))
    scored = fitted.transform(encoded.filter(F.col("split").isin("train", "validation", "test")))
    errors = {r.split: r.mae for r in model.evaluate(scored).collect()}
    base = {r.split: r.mae for r in model.mean_baseline(
        encoded.filter(F.col("split") == "train"), scored).collect()}
    assert errors["validation"] < base["validation"]
    full = model.full_model(encoders, fitted)
    model.save_model(full, f"{out_dir}/m")
    again = model.load_model(f"{out_dir}/m")
    test = examples.filter(F.col("split") == "test")
    a = sorted((r.shuffle_rank, r.prediction) for r in full.transform(test).collect())
    b = sorted((r.shuffle_rank, r.prediction) for r in again.transform(test).collect())
    assert a == b


def test_boosting_stops_after_two_rounds_without_gain(spark, examples):
    encoded = features.encoder_pipeline().fit(examples).transform(examples)
    train, probe = (encoded.filter(F.col("split") == s) for s in ("train", "validation"))
    settings = {"family": "trees", "maxDepth": 3, "stepSize": 1.0, "clip": 500.0}
    fitted = model.boost(train, settings, 30, probe)
    losses = fitted.losses
    assert fitted.best == losses.index(min(losses)) + 1
    assert len(losses) == min(30, fitted.best + 2) and len(losses) < 30
    error = model.evaluate(fitted.model.transform(probe)).first()
    assert error["mse"] == pytest.approx(min(losses))
    base = model.mean_baseline(train, probe).first()
    assert error["mae"] < base["mae"]


@pytest.fixture(scope="module")
def encoded(spark, examples):
    frame = features.encoder_pipeline().fit(examples).transform(examples).persist()
    return [frame.filter(F.col("split") == s).select("label", "features") for s in ("train", "validation")]


def test_growing_on_gives_the_trees_of_one_go(encoded):
    settings = {"maxDepth": 3, "stepSize": 0.5, "clip": 60.0}
    start = model.middle_label(encoded[0])
    whole = model.grow(encoded[0], settings, start, [], 7, encoded[1])
    part = model.grow(encoded[0], settings, start, [], 3, encoded[1])
    rest = model.grow(encoded[0], settings, start, part.trees, 7, encoded[1])
    assert part.losses + rest.losses == whole.losses and rest.mae == whole.mae
    assert [t.toDebugString.split("\n")[1:] for t in rest.trees] == [t.toDebugString.split("\n")[1:] for t in whole.trees]


def test_trees_are_those_of_mllib(encoded):
    frame, probe = encoded
    start = model.middle_label(frame)
    grown = model.grow(frame, {"maxDepth": 4, "stepSize": 1.0, "clip": 1e6}, start, [], 1, probe)
    rest = F.round((F.col("label") - start) * 16) / 16
    tree = DecisionTreeRegressor(labelCol="rest", maxDepth=4).fit(frame.withColumn("rest", rest))
    ours = model.ensemble({"stepSize": 1.0}, start, grown.trees)
    for rows in encoded:
        both = ours.transform(rows).select("features", F.col("prediction").alias("ours"))
        scored = tree.transform(both).select("ours", F.col("prediction") + start).collect()
        assert [a for a, _ in scored] == pytest.approx([b for _, b in scored])


def test_deep_trees_are_those_of_mllib(encoded):
    frame, start = encoded[0], model.middle_label(encoded[0])
    grown = model.grow(frame, {"maxDepth": 7, "stepSize": 1.0, "clip": 1e6}, start, [], 2, frame)
    assert len(grown.trees[0].slots) == 2 ** 8 - 1
    rest = F.round((F.col("label") - start) * 16) / 16
    tree = DecisionTreeRegressor(labelCol="rest", maxDepth=7).fit(frame.withColumn("rest", rest))
    ours = model.ensemble({"stepSize": 1.0}, start, grown.trees[:1]).transform(frame)
    scored = tree.transform(ours.select("features", F.col("prediction").alias("ours"))).select(
        "ours", F.col("prediction") + start).collect()
    assert [a for a, _ in scored] == pytest.approx([b for _, b in scored])
    for count, loss in enumerate(grown.losses, start=1):
        scored = model.ensemble({"stepSize": 1.0}, start, grown.trees[:count]).transform(frame)
        assert model.evaluate(scored.withColumn("split", F.lit("t"))).first().mse == pytest.approx(loss)


def test_only_the_smaller_child_of_a_node_is_added_up(encoded, monkeypatch):
    add_up, asked = trees.add_up, []
    monkeypatch.setattr(trees, "add_up", lambda *args: asked.append(args[-1]) or add_up(*args))
    model.grow(encoded[0], {"maxDepth": 4, "stepSize": 1.0, "clip": 1e6}, 0.0, [], 1)
    # All rows, then at most half of the nodes of each level, then the errors.
    assert [len(nodes) for nodes in asked[:4]] == [1, 1, 2, 4] and len(asked) == 5


def test_few_rows_are_grown_on_by_few_tasks(encoded):
    data = trees.put_into_bins(*(frame.repartition(9) for frame in encoded), 0.0)
    assert data.blocks.rdd.getNumPartitions() == 1
    data.blocks.unpersist()


def test_vectors_give_the_same_predictions_dense_and_sparse(spark):
    rows = [(float(10 * (i % 3) + i % 2), Vectors.dense([i % 3 - 1.0, 0.0, i % 2])) for i in range(60)]
    frame = spark.createDataFrame(rows, ["label", "features"])
    sparse = spark.createDataFrame([(y, Vectors.sparse(3, [(i, x) for i, x in enumerate(v) if x])) for y, v in rows],
                                   ["label", "features"])
    fitted = model.boost(frame, {"maxDepth": 3, "stepSize": 1.0, "clip": 100.0}, 1).model
    for table in (frame, sparse):
        assert all(r.prediction == r.label for r in fitted.transform(table).collect())
    assert model.boost(sparse, {"maxDepth": 3, "stepSize": 1.0, "clip": 100.0}, 1).model.stages[0].trees() == fitted.stages[0].trees()


def test_best_trials_rank_by_error_then_id(spark):
    trials = spark.createDataFrame([("c", "{}", 2.0), ("b", "{}", 1.0), ("a", "{}", 2.0), ("d", "{}", None)],
                                   "trial_id string, settings string, val_mae double")
    assert [(r.rank, r.trial_id) for r in model.best_trials(trials, 2).collect()] == [(1, "b"), (2, "a")]
    assert model.best_trials(trials, 9).count() == 3


def test_exchanged_features_keep_all_values(examples):
    rows = examples.filter(F.col("split") == "test")
    names = ["station", "crowding", "precipitation"]
    changed = train.exchange_features(rows, names, 5).collect()
    before = sorted(rows.collect())
    assert sorted(r[:-1] for r in changed if r.shuffled is None) == [tuple(r) for r in before]
    for name in names:
        after = sorted((r for r in changed if r.shuffled == name), key=lambda r: r.shuffle_rank)
        by_rank = sorted(before, key=lambda r: r.shuffle_rank)
        for column in rows.columns:
            old, new = [r[column] for r in by_rank], [r[column] for r in after]
            assert sorted(map(str, new)) == sorted(map(str, old))
            assert (new == old) == (column != name or name == "precipitation")


def test_linear_model_takes_more_than_4096_features(spark):
    rows = [(float(i % 7), Vectors.sparse(5000, {i: 1.0, 4999: float(i % 7)})) for i in range(60)]
    data = spark.createDataFrame(rows, ["label", "features"])
    scored = model.fit({"family": "linear", "regParam": 0.1}, 20, data).transform(data)
    assert scored.filter(F.abs(F.col("label") - F.col("prediction")) < 1).count() == 60


def test_predictions_truncate_toward_zero(spark, examples, out_dir):
    train = examples.filter(F.col("split") == "train")
    full = model.full_model(features.encoder_pipeline().fit(train),
                            model.regressor({"family": "linear"}, 10).fit(
                                features.encoder_pipeline().fit(train).transform(train)))
    scored = model.predict_delay(full, examples.drop("time_diff"))
    bad = scored.filter(F.col("delay") != (F.signum("raw") * F.floor(F.abs("raw"))).cast("int"))
    assert bad.count() == 0
