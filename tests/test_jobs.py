"""Whole jobs over the smallest tables: files written, splits, vectors and samples."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from railcast.operators import features, model, refine as refining
from railcast.plans import collect, refine, train


def test_splits_survive_their_files(spark, small, out_dir):
    read = {r["split"]: r for r in refine.split_roundtrip(spark, small, f"{out_dir}/splits").collect()}
    labelled = refine.labelled_examples(spark, small)
    sizes = refining.split_sizes(labelled.count())
    assert {s: r["rows"] for s, r in read.items()} == {s: n for s, n in sizes.items() if s != "unused"}
    for split, total in labelled.groupBy("split").agg(F.sum("time_diff")).collect():
        assert split == "unused" or abs(read[split]["sum_time_diff"] - total) < 1e-6


def test_store_partitions_have_few_files(spark, small, out_dir):
    collect.write_arrivals(spark, small, out_dir)
    folders = glob.glob(f"{out_dir}/event_date=*/line_id=*")
    assert len(glob.glob(f"{out_dir}/event_date=*/line_id=*/*.parquet")) == len(folders) > 10


def test_vectors_hold_each_block_in_order(spark, small):
    examples = refine.training_table(spark, small)
    sizes = [examples.where(F.col(c).isNotNull()).select(c).distinct().count() + 1
             for c in features.CATEGORICAL_FEATURES]
    vectors = [r["features"] for r in train.feature_vectors(spark, small).collect()]
    ends = [len(features.NUMERIC_FEATURES)]
    for size in [*sizes, features.GEO_SLOTS]:
        ends.append(ends[-1] + size)
    assert {v.size for v in vectors} == {ends[-1]}
    for vector in vectors[:200]:
        ones = [int(i) for i in vector.indices if i >= ends[0]] if hasattr(vector, "indices") else [
            i for i, x in enumerate(vector) if i >= ends[0] and x]
        assert len(ones) == len(ends) - 1 and all(a <= i < b for i, a, b in zip(ones, ends, ends[1:]))


def test_geo_cross_counts_every_example(spark, small):
    cells = train.geo_cross(spark, small).collect()
    assert sum(c["rows"] for c in cells) == refine.training_table(spark, small).count()
    assert all(0 <= c["slot"] < features.GEO_SLOTS for c in cells)
    assert len({(c["lat_bin"], c["lon_bin"]) for c in cells}) == len(cells)


def test_sample_is_the_start_of_the_test_split(spark, small):
    sample = [r["row_id"] for r in train.prediction_sample(spark, small, 20).collect()]
    first = refine.labelled_examples(spark, small).where("split = 'test'").orderBy("shuffle_rank").limit(20)
    assert sorted(sample) == [r["shuffle_rank"] for r in first.collect()]
