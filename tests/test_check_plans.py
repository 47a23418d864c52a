"""What the data checks read and compute, and the duration rule row by row."""

from __future__ import annotations

import pytest

from spokes import jobs
from spokes.plans import quality

FACT = "ride_id string, duration_seconds long, valid_duration_seconds long, duration_is_valid boolean"


def test_duration_rule_finds_every_kind_of_violation(spark):
    good = [("a", 1, 1, True), ("b", 86400, 86400, True), ("c", 0, None, False), ("d", 86401, None, False), ("e", None, None, False)]
    bad = [
        ("no flag", 5, 5, None),
        ("no masked value", 5, None, True),
        ("no duration", None, 5, True),
        ("zero", 0, 0, True),
        ("too long", 86401, 86401, True),
        ("unequal", 5, 6, True),
        ("masked value kept", 0, 0, False),
        ("in range", 5, None, False),
    ]
    found = quality.duration_violations(spark.createDataFrame(good + bad, FACT)).collect()
    assert {tuple(r) for r in found} == set(bad)


def test_duration_check_parses_each_time_once(spark, sf0001):
    plan = jobs.check_duration(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2


@pytest.mark.parametrize("check", ["check_not_null", "check_unique", "check_relationships", "check_grain"])
def test_checks_read_the_stored_fact(spark, sf0001, check, monkeypatch):
    stored, store = [], jobs.store
    monkeypatch.setattr(jobs, "store", lambda df, name, *rest: stored.append(name) or store(df, name, *rest))
    files = getattr(jobs, check)(spark, sf0001).inputFiles()
    assert stored == ["fct_trips"]
    assert not any("raw_trips" in f for f in files)
