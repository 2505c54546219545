"""Jobs that save tables: each input's own rows, nothing lost, nothing published by mistake."""

import datetime as dt

import pytest

from wattline.operators import readings as rd
from wattline.plans import builds
from wattline.sources.tables import SCHEMAS

START = dt.datetime(2000, 5, 1)


def reading(channel, minute, value, unit="A", year=2000, flag="Y"):
    ts = START + dt.timedelta(minutes=minute)
    return ("QAA000001", channel, ts, value, flag, unit, year, "f.csv", ts + dt.timedelta(days=3))


def input_folder(spark, base, name, rows):
    folder = f"{base}/{name}"
    spark.createDataFrame(rows, SCHEMAS["meter_readings"]).write.parquet(f"{folder}/meter_readings.parquet")
    return folder


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("inputs"))
    day = [reading(1, 5 * i, 2.0) for i in range(288)]
    return (
        input_folder(spark, base, "one", [*day, reading(None, 0, 1.0)]),
        input_folder(spark, base, "two", [reading(2, 5 * i, 3.0) for i in range(288)] + [reading(None, 5, 1.0)]),
    )


@pytest.mark.parametrize("job, options", [
    (builds.raw_readings_ingest, {}), (builds.reduced_readings_build, {}), (builds.reduced_readings_backfill, {}),
    (builds.readings_redelivery_merge, {}), (builds.load_matrix_build, {"aggregate": "sum"}),
])
def test_each_input_gets_its_own_rows(spark, folders, job, options):
    for folder, channel in zip(folders, (1, 2)):
        for _ in range(2):  # the second run reads or replaces what the first saved
            assert {r.profile_id for r in job(spark, folder, **options).select("profile_id").collect()} - {None} == {channel}


def test_ingests_into_one_store_keep_all_rejected_rows(spark, folders, tmp_path):
    for folder in folders:
        builds.raw_readings_ingest(spark, folder, store=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/readings_quarantine").count() == 2
    assert spark.read.parquet(f"{tmp_path}/readings_clean").count() == 576


def test_backfill_of_nothing_is_empty_and_stays_open(spark, folders, tmp_path):
    store = str(tmp_path)
    assert builds.reduced_readings_backfill(spark, folders[0], units=["kW"], store=store).count() == 0
    assert builds.reduced_readings_backfill(spark, folders[0], units=["A"], store=store).where("profile_id = 1").count() == 48


def test_matrix_out_of_range_is_refused_and_not_saved(spark, tmp_path):
    folder = input_folder(spark, str(tmp_path), "spikes", [reading(1, 5 * i, 5000.0) for i in range(288)])
    for _ in range(2):
        with pytest.raises(ValueError, match="outside"):
            builds.load_matrix_build(spark, folder, store=f"{tmp_path}/store")


def test_merging_in_any_split_gives_the_same_table(spark, tmp_path):
    rows = [reading(1, 5 * i, float(i)) for i in range(400)]
    late = [(*r[:3], r[3] + 0.5, *r[4:8], r[8] + dt.timedelta(days=9)) for r in rows[::7]]
    both = spark.createDataFrame(rows + late, SCHEMAS["meter_readings"])
    whole = builds.merge_latest(spark, both, f"{tmp_path}/whole").collect()
    for part in (both.where("value % 1 > 0"), both.where("value % 2 = 0"), both.where("value % 2 = 1")):
        split = builds.merge_latest(spark, part, f"{tmp_path}/split")
    assert sorted(map(str, split.collect())) == sorted(map(str, whole)) and len(whole) == 400


def curves(df):
    return sorted((r.profile_id, r.month_end.month, r.h00, r.h12) for r in df.collect())


def test_load_tables_follow_new_deliveries(spark, tmp_path):
    first = dt.datetime(2000, 7, 1)
    full = lambda channel, day, value: [reading(channel, 1440 * day + 60 * h, value) for h in range(24)]
    later = lambda rows, value: [(*r[:3], value, *r[4:8], first + dt.timedelta(days=1)) for r in rows]
    # May, June and a month that a correction empties; channel 2 has nothing new.
    old = full(1, 0, 1.0) + full(1, 31, 2.0) + full(2, 0, 5.0) + full(3, 70, 4.0)
    old = [(*r[:8], first) for r in old]
    new = later(full(1, 0, 1.0)[:1], 7.0) + later(full(3, 70, 4.0), None)
    folder, store = input_folder(spark, str(tmp_path), "in", old + new), f"{tmp_path}/store"
    for _ in range(2):  # repeating the run changes nothing
        out = builds.load_tables_refresh(spark, folder, first, store=store)
        assert curves(out) == [(1, 5, 7.0, 1.0), (1, 6, 2.0, 2.0), (2, 5, 5.0, 5.0)]
        assert {(r.profile_id, r.month_end.month) for r in out.where("updated").collect()} == {(1, 5)}
    for since in (first - dt.timedelta(days=1), first + dt.timedelta(days=9)):
        assert curves(builds.load_tables_refresh(spark, folder, since, store=f"{tmp_path}/{since:%d}")) == curves(out)


def test_a_stopped_refresh_is_repeated(spark, tmp_path, monkeypatch):
    rows = [reading(1, 60 * h, 1.0) for h in range(24)] + [reading(1, 60 * h, 3.0) for h in range(744, 768)]
    folder, store = input_folder(spark, str(tmp_path), "in", rows), f"{tmp_path}/store"
    write, calls = builds.write_partitioned, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 5:  # hourly rows of the new deliveries are saved, daily ones aren't
            raise OSError("stopped")
        write(*args)

    monkeypatch.setattr(builds, "write_partitioned", stops)
    since = START + dt.timedelta(days=20)
    with pytest.raises(OSError, match="stopped"):
        builds.load_tables_refresh(spark, folder, since, store=store)
    assert curves(builds.load_tables_refresh(spark, folder, since, store=store)) == [(1, 5, 1.0, 1.0), (1, 6, 3.0, 3.0)]


def test_one_reading_per_slot_plans_hash_aggregates(spark, folders):
    raw = spark.read.parquet(f"{folders[0]}/meter_readings.parquet")
    plan = rd.one_reading_per_slot(raw)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
