"""Learned analyses: rider segment classifier and hourly demand forecast.

Both are trained and applied with Spark (MLlib and DataFrame
aggregations) over the whole fact; nothing is sampled or collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions import day_of_week, haversine_m, seconds_between, yyyymm

MEMBER, CASUAL = "member", "casual"
# Months used for training and for scoring.
TRAIN_MONTHS = ("202407", "202503")
SCORE_MONTHS = ("202504", "202506")


def _between(c: Column, bounds: tuple[str, str]) -> Column:
    return (c >= bounds[0]) & (c <= bounds[1])


def trip_features(fact: DataFrame) -> DataFrame:
    """Model inputs derived from fact columns (never ride_id, segment or lineage)."""
    dist = haversine_m(F.col("start_latitude"), F.col("start_longitude"), F.col("end_latitude"), F.col("end_longitude"))
    dur = F.col("valid_duration_seconds").cast("double")
    return fact.select(
        "*",
        F.coalesce(F.log1p(dur), F.lit(0.0)).alias("f_log_duration"),
        F.col("valid_duration_seconds").isNull().cast("double").alias("f_no_duration"),
        F.coalesce(F.log1p(dist), F.lit(0.0)).alias("f_log_distance"),
        dist.isNull().cast("double").alias("f_no_distance"),
        F.coalesce(F.log1p(dist) - F.log1p(dur), F.lit(0.0)).alias("f_log_speed"),
        ((F.col("start_station_key") == F.col("end_station_key")) & (F.col("start_station_key") != "unknown"))
        .cast("double")
        .alias("f_round_trip"),
        (F.col("start_station_key") == "unknown").cast("double").alias("f_unknown_start"),
        (F.col("end_station_key") == "unknown").cast("double").alias("f_unknown_end"),
        F.hour("started_at").cast("string").alias("c_hour"),
        day_of_week(F.col("started_at").cast("date")).cast("string").alias("c_weekday"),
        F.coalesce(F.col("rideable_type"), F.lit("none")).alias("c_bike"),
    )


NUMERIC = ["f_log_duration", "f_no_duration", "f_log_distance", "f_no_distance", "f_log_speed", "f_round_trip", "f_unknown_start", "f_unknown_end"]
CATEGORICAL = ["c_hour", "c_weekday", "c_bike"]


def classifier_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def labelled(fact: DataFrame) -> DataFrame:
    return trip_features(fact.where(F.col("member_casual").isin(MEMBER, CASUAL))).withColumn(
        "label", (F.col("member_casual") == MEMBER).cast("double")
    )


def fit_segment_classifier(fact: DataFrame, model_path: str) -> PipelineModel:
    """Train on the training months only, store the fitted model and return it as stored.

    A model just fitted also holds its training summary, and with it the
    session, which cannot be sent to tasks once the session has observed
    metrics.  The stored model has the same coefficients and no summary.
    """
    train = labelled(fact).where(_between(F.col("source_month"), TRAIN_MONTHS))
    classifier_pipeline().fit(train).save(model_path)
    return PipelineModel.load(model_path)


def score_segments(fact: DataFrame, model: PipelineModel) -> DataFrame:
    """Member probability and predicted segment for each scoring-month trip."""
    rows = labelled(fact).where(_between(F.col("source_month"), SCORE_MONTHS))
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(
        "ride_id",
        "source_month",
        p.alias("member_probability"),
        F.when(p >= 0.5, F.lit(MEMBER)).otherwise(F.lit(CASUAL)).alias("predicted_segment"),
    )


def segment_classifier(fact: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training months, store the model, score the scoring months."""
    return score_segments(fact, fit_segment_classifier(fact, model_path))


HORIZON_HOURS = 168
# A past week counts half as much as one this many weeks later.
HALF_LIFE_WEEKS = 4


def forecast_start(fact: DataFrame) -> dt.datetime | None:
    """The full hour after the last trip start; None without trips.

    Trips dated after their own delivery month carry a mistyped date and do
    not set the clock.
    """
    dated = fact.where(yyyymm(F.col("started_at")) <= F.col("source_month"))
    last = dated.agg(F.max("started_at")).first()[0]
    return last and last.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)


def demand_forecast(fact: DataFrame, start: dt.datetime | None) -> DataFrame:
    """Expected departures per known station for each of the 168 hours from ``start``.

    An hour's forecast is the mean of the station's departures in the same
    hour of all past weeks since its first trip, recent weeks weighing more;
    hours without trips count as zero.  Only trips before ``start`` (a full
    hour) are used.  ``history_trips`` counts an hour's past trips and
    ``last_week_trips`` those of exactly seven days before.  Without a start
    there are no rows.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    # 1 is the hour just before the start, and week 1 the 168 hours before it.
    hours_back = F.ceil(seconds_between(F.col("started_at"), begin) / 3600)
    past = fact.where((F.col("started_at") < begin) & (F.col("start_station_key") != "unknown")).select(
        F.col("start_station_key").alias("station_key"),
        F.pmod(-hours_back, F.lit(HORIZON_HOURS)).cast("int").alias("ahead"),
        F.ceil(hours_back / HORIZON_HOURS).alias("week"),
    )
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    hours = past.groupBy("station_key", "ahead").agg(
        F.sum(F.pow(F.lit(decay), F.col("week") - 1)).alias("weighted_trips"),
        F.count(F.lit(1)).alias("history_trips"),
        F.count_if(F.col("week") == 1).alias("last_week_trips"),
        F.max("week").alias("weeks"),
    )
    # At most 168 entries per station.
    by_ahead = F.map_from_entries(
        F.collect_list(F.struct("ahead", F.struct("weighted_trips", "history_trips", "last_week_trips")))
    )
    known = hours.groupBy("station_key").agg(by_ahead.alias("hours"), F.max("weeks").alias("weeks"))
    week = known.select(
        "station_key",
        ((1 - F.pow(F.lit(decay), "weeks")) / (1 - decay)).alias("total_weight"),
        "hours",
        F.explode(F.sequence(F.lit(0), F.lit(HORIZON_HOURS - 1))).alias("ahead"),
    ).withColumn("past", F.try_element_at("hours", "ahead"))
    at = begin + F.make_dt_interval(hours=F.col("ahead"))
    return week.select(
        "station_key",
        at.alias("forecast_hour"),
        day_of_week(at.cast("date")).alias("day_of_week"),
        F.hour(at).cast("long").alias("hour"),
        (F.coalesce("past.weighted_trips", F.lit(0.0)) / F.col("total_weight")).alias("expected_departures"),
        F.coalesce("past.history_trips", F.lit(0)).cast("long").alias("history_trips"),
        F.coalesce("past.last_week_trips", F.lit(0)).cast("long").alias("last_week_trips"),
    )


# Mondays of the weeks that the forecast is tested on.
BACKTEST_WEEKS = tuple(dt.datetime(2025, 6, day) for day in (2, 9, 16, 23))


def forecast_backtest(fact: DataFrame, weeks: Sequence[dt.datetime] = BACKTEST_WEEKS) -> DataFrame:
    """Forecast each week from the trips before it and compare with what happened.

    One row per week: its station-hours, actual and forecast departures, and
    the root mean squared errors of the forecast and of repeating the
    week before.
    """
    started = F.col("started_at")
    hour = started - F.make_dt_interval(mins=F.minute(started), secs=F.date_part(F.lit("SECOND"), started))
    actual = fact.groupBy(
        F.col("start_station_key").alias("station_key"), hour.alias("forecast_hour")
    ).agg(F.count(F.lit(1)).alias("actual"))

    def tested(start: dt.datetime) -> DataFrame:
        begin = F.lit(start).cast("timestamp_ntz")
        end = F.lit(start + dt.timedelta(hours=HORIZON_HOURS)).cast("timestamp_ntz")
        during = actual.where((F.col("forecast_hour") >= begin) & (F.col("forecast_hour") < end))
        both = demand_forecast(fact, start).join(during, ["station_key", "forecast_hour"], "left")
        n = F.coalesce("actual", F.lit(0))
        return both.agg(
            F.lit(start.date()).alias("week_start"),
            F.count(F.lit(1)).alias("station_hours"),
            F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("actual_departures"),
            F.coalesce(F.sum("expected_departures"), F.lit(0.0)).alias("forecast_departures"),
            F.sqrt(F.avg(F.pow(F.col("expected_departures") - n, F.lit(2)))).alias("forecast_rmse"),
            F.sqrt(F.avg(F.pow(F.col("last_week_trips") - n, F.lit(2)))).alias("repeat_rmse"),
        )

    return reduce(DataFrame.unionByName, [tested(w) for w in weeks])
