"""Rejected rows are kept beside the output, with a reason."""

from __future__ import annotations

from railcast.plans import collect, common, refine


def test_unreadable_polls_are_kept(spark, small, out_dir):
    collect.collect_arrivals(spark, small, f"{out_dir}/store")
    kept = spark.read.parquet(f"{out_dir}/store-rejected")
    expected = common.line_feed(spark, small).quarantine
    assert kept.count() == expected.count() > 0
    assert kept.filter("reason is null").isEmpty()


def test_unmatched_events_are_kept(spark, small, out_dir):
    refine.refine_history(spark, small, f"{out_dir}/refined")
    kept = spark.read.parquet(f"{out_dir}/refined-rejected")
    assert kept.count() == refine.training_examples(spark, small).quarantine.count() > 0
    assert kept.filter("reason is null").isEmpty()
