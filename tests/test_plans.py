"""How much of the readings a job moves and holds at a time."""

import datetime as dt

import pytest
from wattline.operators import outages
from wattline.operators import readings as rd
from wattline.sources.tables import SCHEMAS

START = dt.datetime(2000, 5, 1)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("readings") / "meter_readings.parquet")
    times = [START + dt.timedelta(minutes=5 * i) for i in range(288)]
    rows = [("R", channel, ts, float(channel + ts.hour), "Y", "A", 2000, "f.csv", ts) for channel in (1, 2, 3) for ts in times]
    spark.createDataFrame(rows, SCHEMAS["meter_readings"]).write.parquet(path)
    return spark.read.parquet(path)


def plan(df, stage="executedPlan"):
    return getattr(df._jdf.queryExecution(), stage)().toString()


def test_outages_reduce_readings_before_they_are_moved(raw):
    moved = plan(rd.channel_outages(raw)).rsplit("Exchange", 1)[1]
    assert "partial_min" in moved and "partial_max" in moved


@pytest.mark.parametrize("threshold, gaps", [(4, 3), (5, 1), (29.5, 1), (30, 0), (0, 3)])
def test_outages_are_found_at_any_threshold(spark, threshold, gaps):
    rows = [("R", 1, START + dt.timedelta(minutes=m), 1.0, "Y", "A", 2000, "f.csv", START) for m in (3, 8, 38, 43, 43)]
    assert rd.channel_outages(spark.createDataFrame(rows, SCHEMAS["meter_readings"]), threshold).count() == gaps


def test_parts_follow_the_number_of_rows(raw, monkeypatch):
    monkeypatch.setattr(rd, "ROWS_A_TASK", 20)
    assert rd.distinct_rows(raw, ["profile_id", "ts"]).rdd.getNumPartitions() == 3 * 288 // 20 + 1


def test_latest_delivery_reads_the_readings_once(raw):
    assert plan(rd.latest_delivery(raw)).count("FileScan") == 1


def test_only_raw_columns_are_moved(raw):
    moved = plan(rd.resample_readings(raw), "optimizedPlan").split("RepartitionByExpression", 1)[1]
    assert "value_clean" not in moved and "bucket_start" not in moved


def test_outage_scope_compares_stored_gaps_and_runs(spark, raw):
    index = spark.createDataFrame([(1, 2000, 7), (2, 2000, 7)], "profile_id long, study_year int, group_id long")
    scopes = outages.outage_scope(rd.channel_outages(raw, 4), raw, index)
    assert "FileScan" not in plan(scopes) and scopes.count() == 3 * 287
