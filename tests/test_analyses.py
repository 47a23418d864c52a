"""Approximate, graph, history and learned analyses against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from spokes.operators.components import connected_components
from spokes.operators.nearest import nearest_target
from spokes.plans import analytics, fleet, learning, stations, usage_groups
from spokes.plans.models import Models
from spokes.sources import tables
from spokes.sources.feed import feed_explode


@pytest.fixture(scope="module")
def m(spark, sf001):
    return Models.read(spark, sf001)


def test_duration_quantiles_within_rank_tolerance(m):
    fact = m.fct_trips
    got = {(r["member_casual"], r["rideable_type"]): r for r in analytics.duration_quantiles(fact).collect()}
    values = defaultdict(list)
    for r in fact.where("valid_duration_seconds is not null").select("member_casual", "rideable_type", "valid_duration_seconds").collect():
        values[(r[0], r[1])].append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        g = got[key]
        assert g["valid_trips"] == n
        assert g["p50"] <= g["p90"] <= g["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            lo, hi = exact_rank - 0.01 * n, exact_rank + 0.01 * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == g[col]]
            assert ranks and any(lo - 1 <= r <= hi + 1 for r in ranks), (key, col)


def test_approx_distinct_within_three_percent(m):
    got = {r["source_month"]: r for r in analytics.approx_distinct_rides(m.stg_trips).collect()}
    exact = {r["source_month"]: r for r in m.stg_trips.groupBy("source_month").agg(F.count_distinct("ride_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    for month, e in exact.items():
        assert got[month]["staged_rows"] == e["n"]
        assert abs(got[month]["approx_distinct_ride_ids"] - e["d"]) <= 0.03 * e["d"]


def union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: (min(c), len(c)) for c in comp.values() for n in c}


def test_alias_clusters_equal_union_find(m):
    got = {r[0]: (r[1], r[2]) for r in stations.station_alias_clusters(m.station_sightings, m.station_aliases, m.candidate_pairs).collect()}
    nodes = [r[0] for r in stations.station_ids(m.station_sightings).collect()]
    groups = defaultdict(set)
    for r in m.station_aliases.collect():
        groups["n:" + r["normalized_name"]].add(r["historical_station_id"])
    for r in m.candidate_pairs.collect():
        groups["f:" + r["gbfs_station_id"]].add(r["historical_station_id"])
    assert got == union_find(nodes, groups.values())
    assert any(size > 1 for _, size in got.values())


def test_components_on_a_chain_and_a_star(spark):
    memberships = spark.createDataFrame(
        [("a", "h1"), ("b", "h1"), ("b", "h2"), ("c", "h2"), ("c", "h3"), ("d", "h3"), ("x", "hub"), ("y", "hub"), ("z", "hub")],
        "node string, hub string",
    )
    nodes = spark.createDataFrame([(n,) for n in "abcdxyzq"], "node string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, memberships).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "x", "q": "q"}


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_target_equals_brute_force_including_far_points(spark):
    import random

    rnd = random.Random(3)
    pts = [(f"p{i}", 41.6 + rnd.random() * 0.5, -87.9 + rnd.random() * 0.5) for i in range(60)]
    pts += [("far_north", 70.0, -87.7), ("far_west", 41.8, -120.0), ("far_south", -33.9, 151.2), ("date_line", -17.0, 179.995), ("misplaced", 4190.0, -87.7), ("wrapped", 41.8, 272.3)]
    tgt = [(f"t{i:03d}", 41.6 + rnd.random() * 0.5, -87.9 + rnd.random() * 0.5) for i in range(40)]
    tgt += [("tie_a", 41.0, -88.0), ("tie_b", 41.0, -88.0), ("across", -17.0, -179.995), ("same_side", -17.0, 179.90)]
    pdf = spark.createDataFrame(pts, "point_id string, lat double, lon double")
    tdf = spark.createDataFrame(tgt, "target_id string, lat double, lon double")
    got = {r["point_id"]: (r["target_id"], r["distance_m"]) for r in nearest_target(pdf, tdf).collect()}
    for pid, la, lo in pts:
        best = min(((haversine(la, lo, tl, tn), tid) for tid, tl, tn in tgt))
        assert got[pid][0] == best[1], pid
        assert math.isclose(got[pid][1], best[0], rel_tol=1e-9, abs_tol=1e-6)


def test_segment_classifier_beats_chance_on_held_out_months(spark, m, scratch):
    fact = m.fct_trips.checkpoint()
    scored = learning.segment_classifier(fact, f"{scratch}/model")
    truth = fact.where(F.col("source_month").between("202504", "202506") & F.col("member_casual").isin("member", "casual"))
    assert scored.count() == truth.count()
    j = scored.join(truth.select("ride_id", "source_month", "member_casual").dropDuplicates(["ride_id", "source_month"]), ["ride_id", "source_month"])
    j = j.withColumn("label", (F.col("member_casual") == "member").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="member_probability", labelCol="label").evaluate(j)
    assert auc >= 0.65
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(f"{scratch}/model") is not None


def test_segment_classifier_scores_after_the_session_observed_metrics(spark, scratch):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    fact = spark.range(40).selectExpr(
        "cast(id as string) ride_id",
        "if(id < 30, '202501', '202504') source_month",
        "if(id % 2 = 0, 'member', 'casual') member_casual",
        "if(id % 2 = 0, 300L, 3000L) valid_duration_seconds",
        "'classic_bike' rideable_type",
        "timestamp_ntz'2025-01-06 08:00:00' started_at",
        "'a' start_station_key",
        "'b' end_station_key",
        "41.9D start_latitude",
        "-87.6D start_longitude",
        "41.8D end_latitude",
        "-87.6D end_longitude",
    )
    scored = learning.segment_classifier(fact, f"{scratch}/model").collect()
    assert {int(r["ride_id"]): r["predicted_segment"] for r in scored} == {i: "casual" if i % 2 else "member" for i in range(30, 40)}


FACT = "start_station_key string, started_at timestamp_ntz, source_month string"


def test_demand_forecast_covers_every_hour_and_weighs_recent_weeks(spark):
    at = dt.datetime
    trips = [
        ("a", at(2025, 6, 9, 8, 30), "202506"),
        ("a", at(2025, 6, 16, 8, 0), "202506"),
        ("a", at(2025, 6, 16, 8, 59, 59, 500000), "202506"),
        ("b", at(2025, 6, 22, 23, 59, 59), "202506"),
        ("unknown", at(2025, 6, 20, 1), "202506"),
        ("b", at(2052, 1, 1), "202506"),  # a mistyped year
    ]
    fact = spark.createDataFrame(trips, FACT)
    start = learning.forecast_start(fact)
    assert start == at(2025, 6, 23)
    rows = {(r["station_key"], r["forecast_hour"]): r for r in learning.demand_forecast(fact, start).collect()}
    hours = [start + dt.timedelta(hours=h) for h in range(168)]
    assert set(rows) == {(s, h) for s in "ab" for h in hours}
    weight = 0.5 ** (1 / learning.HALF_LIFE_WEEKS)
    monday = rows["a", at(2025, 6, 23, 8)]
    assert (monday["day_of_week"], monday["hour"], monday["history_trips"], monday["last_week_trips"]) == (1, 8, 3, 2)
    assert monday["expected_departures"] == pytest.approx((2 + weight) / (1 + weight))
    assert rows["b", hours[-1]]["expected_departures"] == 1
    assert sum(r["history_trips"] for r in rows.values()) == 4
    assert learning.demand_forecast(fact.limit(0), learning.forecast_start(fact.limit(0))).count() == 0


def test_forecast_beats_repeating_the_week_before(m):
    rows = learning.forecast_backtest(m.fct_trips.checkpoint()).collect()
    assert [str(r["week_start"]) for r in rows] == ["2025-06-02", "2025-06-09", "2025-06-16", "2025-06-23"]
    assert all(0 < r["forecast_rmse"] < r["repeat_rmse"] for r in rows)
    fact = m.fct_trips.where("start_station_key <> 'unknown' and started_at < '2025-06-09'").select("start_station_key", "started_at").toPandas()
    old = fact[fact.started_at < "2025-06-02"]
    assert rows[0]["station_hours"] == 168 * old.start_station_key.nunique()
    assert rows[0]["actual_departures"] == (~fact.index.isin(old.index) & fact.start_station_key.isin(old.start_station_key)).sum()


def test_usage_groups(m, spark):
    got = usage_groups.station_usage_groups(m.fct_trips).join(usage_groups.usage_profiles(m.fct_trips).drop("trip_count"), "station_key").toPandas()
    profiles = np.array(got["profile"].tolist())
    assert np.allclose(profiles.sum(axis=1), 1) and set(got["group_id"]) == {0, 1, 2, 3}
    centres = np.array([profiles[got["group_id"] == g].mean(axis=0) for g in range(4)])
    distance = np.linalg.norm(profiles[:, None] - centres[None], axis=2)
    assert (distance[np.arange(len(got)), got["group_id"]] <= distance.min(axis=1) + 1e-6).mean() >= 0.99
    few = [(s, dt.datetime(2025, 6, 7 + d, 9), "202506") for s, d in (("a", 0), ("b", 0), ("c", 2))]
    groups = {r["station_key"]: r["group_id"] for r in usage_groups.station_usage_groups(spark.createDataFrame(few, FACT)).collect()}
    assert groups["a"] == groups["b"] != groups["c"] and set(groups.values()) == {0, 1}


def test_crosswalk_error_rate(spark):
    fact = spark.createDataFrame([("a", 41.0, -87.0), ("b", 42.0, -87.0), ("c", None, None)], "start_station_key string, start_latitude double, start_longitude double")
    dim = spark.createDataFrame([("a", "matched", "f1"), ("b", "matched", "f1"), ("c", "matched", "f2")], "station_key string, matching_status string, gbfs_station_id string")
    feed = spark.createDataFrame([("f1", "One", 41.0, -87.0), ("f2", "Two", 42.0005, -87.0)], "station_id string, station_name string, latitude double, longitude double")
    rows = [tuple(r) for r in stations.crosswalk_error_rate(fact, dim, feed).collect()]
    assert rows == [(25, 2, 1, 0, 0.5, 0.0), (50, 2, 1, 0, 0.5, 0.0), (100, 2, 2, 1, 1.0, 0.5), (200, 2, 2, 1, 1.0, 0.5), (None, 2, 2, 1, 1.0, 0.5)]


def test_components_on_a_long_chain(spark):
    """A chain of 1,000 codes is one cluster, whatever the order of its names."""
    codes = [f"c{(i * 389) % 1000:04d}" for i in range(1000)]
    links = [(codes[i], f"h{i}") for i in range(999)] + [(codes[i + 1], f"h{i}") for i in range(999)]
    nodes = spark.createDataFrame([(c,) for c in codes] + [("alone",)], "node string")
    memberships = spark.createDataFrame(links, "node string, hub string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, memberships).collect()}
    assert got.pop("alone") == "alone"
    assert set(got.values()) == {"c0000"} and len(got) == 1000


def test_area_demand_rounds_by_decimal_digits(spark):
    columns = "start_latitude double, start_longitude double, member_casual string, start_station_key string"
    rows = [
        (41.895, -87.625, "member", "historical:a"),
        (41.9, -87.63, "member", "unknown"),
        (41.9, -87.63, "member", "historical:a"),
        (-0.001, 0.0, "member", "historical:b"),
        (None, -87.63, "casual", "unknown"),
        (41.9, None, "casual", "historical:b"),
    ]
    got = analytics.area_demand(spark.createDataFrame(rows, columns)).orderBy("member_casual", "area_latitude").collect()
    assert [tuple(map(str, r)) for r in got] == [
        ("None", "None", "casual", "2", "1", "1", "1.0"),
        ("0.0", "0.0", "member", "1", "0", "1", "0.25"),
        ("41.9", "-87.63", "member", "3", "1", "1", "0.75"),
    ]


def test_fleet_in_use_counts_a_ride_once_at_an_instant(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-01-{text}")
    rows = [
        ("a", "classic", at("01 23:50:00"), at("02 00:10:00"), True),
        ("a", "classic", at("01 23:55:00"), at("02 00:20:00"), True),
        ("b", "classic", at("02 00:20:00"), at("02 01:30:00"), True),
        ("c", "classic", at("02 01:30:00"), at("03 00:00:00"), True),
        ("d", "classic", at("02 23:59:59.500"), at("03 00:00:00.250"), True),
        ("e", None, at("02 10:00:00"), at("02 10:00:01"), True),
        ("f", "classic", at("02 01:00:00"), at("02 01:00:00"), False),
    ]
    columns = "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, duration_is_valid boolean"
    got = {tuple(r) for r in fleet.fleet_in_use(spark.createDataFrame(rows, columns)).collect()}
    first, second, third = (dt.date(2025, 1, day) for day in (1, 2, 3))
    assert got == {
        (first, "classic", 1, at("01 23:50:00"), 0),
        (second, "classic", 2, at("02 23:59:59.500"), 1),
        (third, "classic", 1, at("03 00:00:00"), 1),
        (second, None, 1, at("02 10:00:00"), 0),
    }


def test_crosswalked_stations_take_positions_within_the_acceptable_limit(spark):
    dim = spark.createDataFrame(
        [
            ("k1", "a", "A", "matched", "f1", "One", 10),
            ("k2", "b", "B", "unmatched", None, None, None),
            ("k3", "c", "C", "ambiguous", None, None, None),
            ("unknown", None, "Unknown", "unknown", None, None, None),
        ],
        "station_key string, historical_station_id string, historical_station_name string, matching_status string,"
        " gbfs_station_id string, gbfs_station_name string, capacity int",
    )
    crosswalk = spark.createDataFrame([("b", "f2", 40.0), ("c", "f2", 60.0)], "historical_station_id string, gbfs_station_id string, distance_m double")
    feed = spark.createDataFrame([("f1", "One", 10), ("f2", "Two", 20), ("f2", "Two again", None)], "station_id string, station_name string, capacity int")
    rates = spark.createDataFrame([(25, None), (50, 0.0), (100, 0.2), (None, 0.0)], "limit_m int, error_rate double")

    def matches(max_error_rate):
        limit = stations.acceptable_limit(rates, max_error_rate)
        rows = stations.crosswalked_stations(dim, crosswalk, feed, limit).collect()
        return {(r["station_key"], r["match_source"], r["gbfs_station_name"], r["capacity"], r["limit_m"]) for r in rows}

    close = {("k2", "position", "Two", 20), ("k2", "position", "Two again", None)}
    by_name, unknown = ("k1", "name", "One", 10), ("unknown", None, None, None)
    assert matches(0.001) == {(*r, 50) for r in close | {by_name, unknown, ("k3", None, None, None)}}
    assert matches(0.5) == {(*r, 100) for r in close | {by_name, unknown, ("k3", "position", "Two", 20), ("k3", "position", "Two again", None)}}
    assert matches(-1.0) == {(*r, None) for r in {by_name, unknown, ("k2", None, None, None), ("k3", None, None, None)}}
