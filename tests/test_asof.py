"""Bucketed as-of join against a brute-force search."""

from __future__ import annotations

import random

import pytest

from railcast.operators.asof import asof_join


def brute(left, right, direction, inclusive):
    out = []
    for lid, k, t in left:
        cands = [(rt, tb, v) for rk, rt, tb, v in right if rk == k and (
            (rt <= t if inclusive else rt < t) if direction == "backward"
            else (rt >= t if inclusive else rt > t))]
        if not cands:
            out.append((lid, None))
        elif direction == "backward":
            out.append((lid, max(cands)[2]))
        else:
            out.append((lid, min(cands)[2]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_matches_brute_force(spark, direction, inclusive):
    rng = random.Random(7)
    left = [(i, rng.choice("ab"), rng.randint(0, 200)) for i in range(60)]
    right = [(rng.choice("abc"), rng.randint(0, 200), i, f"v{i}") for i in range(40)]
    ldf = spark.createDataFrame(left, "lid int, k string, t long")
    rdf = spark.createDataFrame(right, "k string, rt long, tb int, v string")
    got = asof_join(ldf, rdf, on=["k"], left_time="t", right_time="rt", columns=["v"],
                    direction=direction, inclusive=inclusive, tiebreak=["tb"], bucket_width=25)
    rows = sorted(((r.lid, r.v) for r in got.collect()), key=repr)
    assert rows == brute(left, right, direction, inclusive)
    assert got.count() == len(left)


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_null_keys_ties_and_empty_buckets(spark, direction, inclusive):
    # Null keys match null keys; times repeat often; narrow buckets leave
    # many buckets without right rows, so most matches come from the carry.
    rng = random.Random(11)
    keys = ["a", "b", None]
    left = [(i, rng.choice(keys), rng.randint(0, 60) * 5) for i in range(300)]
    right = [(rng.choice(keys + ["c"]), rng.randint(0, 30) * 10, i, f"v{i}") for i in range(80)]
    ldf = spark.createDataFrame(left, "lid int, k string, t long")
    rdf = spark.createDataFrame(right, "k string, rt long, tb int, v string")
    got = asof_join(ldf, rdf, on=["k"], left_time="t", right_time="rt", columns=["v"],
                    direction=direction, inclusive=inclusive, tiebreak=["tb"], bucket_width=7)
    rows = sorted(((r.lid, r.v) for r in got.collect()), key=repr)
    assert rows == brute(left, right, direction, inclusive)


def test_asof_shuffles_keys_once(spark, capsys):
    left = spark.range(3).selectExpr("id AS lid", "string(id) AS k", "id AS t")
    right = spark.range(3).selectExpr("string(id) AS k", "id AS rt", "id AS v")
    got = asof_join(left, right, on=["k"], left_time="t", right_time="rt", columns=["v"], bucket_width=None)
    got.explain()
    assert "struct(lid, " in (plan := capsys.readouterr().out) and ", k, " not in plan
    assert got.columns == ["lid", "k", "t", "v"] and sorted(got.collect()) == [(i, str(i), i, i) for i in range(3)]
