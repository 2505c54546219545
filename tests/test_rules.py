"""Hand-computed cases for the study's rules, on small rows built here."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.functions.time import round_to_second
from wattline.functions.values import bin_values, deflate, recode, valid_from_flag
from wattline.config import PRICE_INDEX
from wattline.operators import answers as an
from wattline.operators import features as fe
from wattline.operators import households as hh
from wattline.operators import power as pw
from wattline.operators import readings as rd
from wattline.operators import series as se
from wattline.sources.tables import SCHEMAS

READING = SCHEMAS["meter_readings"]


def readings(spark, rows):
    """Rows of (profile, ts, value, flag[, unit, year, recorder]) as raw readings."""
    full = []
    for r in rows:
        p, ts, v, flag = r[:4]
        unit = r[4] if len(r) > 4 else "A"
        year = r[5] if len(r) > 5 else 2012
        rec = r[6] if len(r) > 6 else "REC1"
        full.append((rec, p, ts, v, flag, unit, year, "f.csv", datetime(2012, 12, 1)))
    return spark.createDataFrame(full, READING)


def test_flags(spark):
    df = spark.createDataFrame([("Y",), (" Y ",), ("N",), ("y",), ("",), (None,), ("\tY",)], "f string")
    assert [r[0] for r in df.select(valid_from_flag("f")).collect()] == [1, 1, 0, 0, 0, 0, 1]


def test_round_to_second_half_even(spark):
    ts = [datetime(2012, 1, 1, 0, 0, 0, 500000), datetime(2012, 1, 1, 0, 0, 1, 500000),
          datetime(2012, 1, 1, 0, 59, 59, 997000)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = [r[0] for r in df.select(round_to_second("ts")).collect()]
    assert got == [datetime(2012, 1, 1), datetime(2012, 1, 1, 0, 0, 2), datetime(2012, 1, 1, 1)]


def test_hour_mean_includes_invalid_and_flags_bucket(spark):
    raw = readings(spark, [
        (1, datetime(2012, 2, 1, 0, 5), 2.0, "Y"), (1, datetime(2012, 2, 1, 0, 10), 4.0, "Y"),
        (1, datetime(2012, 2, 1, 0, 15), 9.0, "N"), (1, datetime(2012, 2, 1, 1, 5), 7.0, "Y"),
        (1, datetime(2012, 2, 1, 2, 5), None, "Y"),
        (1, datetime(2012, 2, 1, 1, 5), 7.0, "Y"),  # exact repeat, counted once
    ])
    got = sorted((r.bucket_start.hour, r.value, r.valid) for r in rd.hourly_readings(raw).collect())
    assert got == [(0, 5.0, 0), (1, 7.0, 1)]


def test_shared_voltage_power(spark):
    raw = readings(spark, [
        (1, datetime(2008, 3, 1, 0, 5), 230.0, "Y", "V", 2008),
        (2, datetime(2008, 3, 1, 0, 5), 10.0, "Y", "A", 2008),
        (3, datetime(2008, 3, 1, 0, 5), 5.0, "N", "A", 2008),
    ])
    channels = spark.createDataFrame([(1, 1)], "profile_id bigint, unit_code int")
    got = sorted((r.profile_id_i, round(r.kw_calculated, 6), r.valid_calculated)
                 for r in pw.channel_power(rd.hourly_readings(raw), channels).collect())
    assert got == [(2, 2.3, 1), (3, 1.15, 0)]


def test_block_power_needs_all_four(spark):
    rows = []
    for p, unit, v in [(11, "V", 230.0), (12, "A", 2.0), (13, "kVA", 0.5), (14, "kW", 0.4)]:
        rows.append((p, datetime(2012, 3, 1, 0, 5), v, "Y", unit, 2012))
        if p != 13:
            rows.append((p, datetime(2012, 3, 1, 1, 5), v, "Y", unit, 2012))
    channels = spark.createDataFrame([], "profile_id bigint, unit_code int")
    got = pw.channel_power(rd.hourly_readings(readings(spark, rows)), channels).collect()
    assert [r.ts for r in got] == [datetime(2012, 3, 1, 0, 0)]


def test_period_power_and_annual_fill_empty_month(spark):
    power = spark.createDataFrame(
        [("R", 2012, datetime(2012, 1, 5), 12, 1.0, 1, 11, 230.0, 1, 100.0, 1, 1.0, 1, 0.2, 1),
         ("R", 2012, datetime(2012, 3, 5), 12, 1.0, 1, 11, 230.0, 1, 200.0, 1, 1.0, 1, 0.2, 1)],
        "recorder_id string, study_year int, ts timestamp_ntz, profile_id_i bigint, value_i double, "
        "valid_i int, profile_id_v bigint, value_v double, valid_v int, value_kw double, valid_kw int, "
        "value_kva double, valid_kva int, kw_calculated double, valid_calculated int",
    )
    periods = pw.period_power(power, "M")
    feb = [r for r in periods.collect() if r.period_end == date(2012, 2, 29)]
    assert feb and feb[0].sum_kw == 0.0 and feb[0].interval_hours == 696
    (annual,) = pw.annual_demand(periods, "M").collect()
    assert annual.kw_mean == 100.0 and annual.kw_std == 100.0 and annual.interval_hours_sum == 2184


def test_daytype_and_season(spark):
    power = spark.createDataFrame(
        [(2012, datetime(2012, 2, 3, 5), 12, 1.0, 1, 3.0, 1), (2012, datetime(2012, 2, 3, 5), 12, 3.0, 1, 3.0, 0)],
        "study_year int, ts timestamp_ntz, profile_id_i bigint, value_kw double, valid_i int, "
        "value_kva double, valid_calculated int",
    ).withColumn("kw_calculated", F.lit(None).cast("double"))
    (row,) = pw.daytype_demand(power).collect()
    assert row.daytype == "Weekday" and row.kw_mean == 2.0
    assert math.isclose(row.kw_std, math.sqrt(2)) and row.valid_obs_ratio == 0.5
    days = spark.createDataFrame([(date(2012, 2, 4),), (date(2012, 2, 5),)], "d date")
    from wattline.functions.time import day_type
    assert [r[0] for r in days.select(day_type("d")).collect()] == ["Saturday", "Sunday"]
    monthly = spark.createDataFrame(
        [(1, 2012, 5, "Weekday", 0, 1.0, None, 20, 20, 1.0), (1, 2012, 6, "Weekday", 0, 3.0, None, 2, 2, 1.0)],
        "profile_id_i bigint, study_year int, month int, daytype string, hour int, kw_mean double, "
        "kw_std double, valid_hours bigint, total_hours bigint, valid_obs_ratio double",
    )
    (s,) = pw.seasonal_demand(monthly).collect()
    assert s.season == "high" and s.kw_mean == 2.0 and s.total_hours == 22


def test_household_index_sentinels(spark):
    channels = spark.createDataFrame(
        [(1, "R", 2), (2, "R", 2), (3, "R", 2), (4, "R", 2)], "profile_id bigint, recorder_id string, unit_code int"
    )
    links = spark.createDataFrame(
        [(10, 1, 0, 0), (0, 1, 77, 0), (11, 3, 0, 0), (12, 4, 0, 0), (10, 1, 0, 0)],
        "group_id bigint, profile_id bigint, answer_id bigint, consumer_id bigint",
    )
    groups = spark.createDataFrame(
        [(10, 1, "Domestic", None, 2001, "x", "Site"), (11, 1, "Domestic", "Namibia", 2001, "x", "Site"),
         (12, 1, "Domestic", "Metro LR", 2001, "x", "Site")],
        "group_id bigint, context_id bigint, sector string, survey string, study_year int, location string, loc_name string",
    )
    got = sorted((r.profile_id, r.answer_id) for r in hh.household_index(channels, links, groups).collect())
    assert got == [(1, 77), (4, 0)]


def test_search_is_ordered_and_case_blind(spark):
    cat = spark.createDataFrame([(1, 3, "Hot (water)/x", 3, 1, None)],
                                "question_id bigint, questionnaire_id int, question string, datatype_code int, column_no int, column_alias string")
    assert an.question_search(cat, "HoT wAtER").count() == 1
    with pytest.raises(LookupError):
        an.question_search(cat, "water hot")


def test_deflate_bin_recode(spark):
    df = spark.createDataFrame([(1000.0, 1994), (1000.0, 2014)], "x double, y int")
    assert [r[0] for r in df.select(deflate(F.col("x"), F.col("y"), PRICE_INDEX)).collect()] == [3773.58, 1136.36]
    inc = spark.createDataFrame([(0.0,), (1800.0,), (500000.0,)], "x double")
    edges, labels = [0, 1800, 500000], ["low", "high"]
    got = [r[0] for r in inc.select(bin_values("x", edges, labels, right=False, include_lowest=True)).collect()]
    assert got == ["low", "high", None]
    area = spark.createDataFrame([(0.0,), (50.0,), (500.0,)], "x double")
    got = [r[0] for r in area.select(bin_values("x", [0, 50, 500], ["a", "b"])).collect()]
    assert got == [None, "a", "b"]
    codes = spark.createDataFrame([(1.0,), (0.0,), (12.0,)], "x double")
    assert [r[0] for r in codes.select(recode("x", {1: "a"})).collect()] == ["a", None, "12.0"]
    assert [r[0] for r in codes.select(recode("x", {0: "never"})).collect()][1] == "never"


def test_one_row_per_profile_keeps_lowest_answer(spark):
    df = spark.createDataFrame([(1, 7, 2001, "a"), (1, 3, 2002, "b")],
                               "profile_id bigint, answer_id bigint, study_year int, f string")
    (row,) = fe.one_row_per_profile(df).collect()
    assert row.answer_id == 3 and row.f == "b"


def test_site_regions_hole_and_boundary(spark):
    ring = lambda pts: [{"x": float(x), "y": float(y)} for x, y in pts]
    bounds = spark.createDataFrame(
        [("GT", "M", "D", [ring([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]),
                          ring([(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)])])],
        SCHEMAS["municipal_bounds"],
    )
    points = spark.createDataFrame(
        [("a", 3.0, 3.0), ("b", 1.5, 1.5), ("c", 2.0, 0.0), ("d", 5.0, 5.0)], "loc_name string, lat double, lon double"
    )
    got = {r.loc_name: r.province for r in hh.site_regions(points, bounds).collect()}
    assert got == {"a": "GP", "b": None, "c": None, "d": None}


def test_latest_delivery_is_batch_order_free(spark):
    rows = [
        ("R", 1, datetime(2012, 1, 1, 0, 5), 1.0, "Y", "A", 2012, "a.csv", datetime(2012, 2, 1)),
        ("R", 1, datetime(2012, 1, 1, 0, 5), 2.0, "N", "A", 2012, "b.csv", datetime(2012, 3, 1)),
        ("R", 1, datetime(2012, 1, 1, 0, 10), 3.0, "Y", "A", 2012, "a.csv", datetime(2012, 2, 1)),
    ]
    df = spark.createDataFrame(rows, READING)
    once = sorted(map(tuple, rd.latest_delivery(df).collect()))
    assert len(once) == 2 and any(r[3] == 2.0 for r in once)
    first, second = spark.createDataFrame(rows[1:], READING), spark.createDataFrame(rows[:1], READING)
    staged = rd.keep_latest(rd.keep_latest(rd.cleaned_rows(first)).unionByName(rd.cleaned_rows(second)))
    assert sorted(map(tuple, staged.collect())) == once


def test_dead_runs_span_missing_hours_and_end_with_use(spark):
    hours = lambda day, span, value: [(1, datetime(2012, 3, day, h, 5), value, "N") for h in span]
    # A day of zeros with a gap in it, one hour of use, and zeros to the end.
    rows = hours(1, range(0, 24, 2), 0.0) + hours(2, range(12), 0.0) + hours(2, [12], 1.0) + hours(3, range(5), 0.0)
    raw = readings(spark, rows + rows[:3] + [(1, datetime(2012, 3, 3, 4, 10), None, "Y")])
    (run,) = se.dead_circuit_runs(raw).collect()
    assert (run.run_start, run.run_end) == (datetime(2012, 3, 1), datetime(2012, 3, 2, 11))
    assert run.n_hours == 24 and not run.open_end
    assert [r.open_end for r in se.dead_circuit_runs(raw, 5).orderBy("run_start").collect()] == [False, True]


def test_missing_hours_take_the_mean_of_like_days(spark):
    raw = readings(spark, [
        (1, datetime(2012, 3, 5, 7, 5), 2.0, "Y"), (1, datetime(2012, 3, 6, 7, 5), 4.0, "Y"),  # Monday, Tuesday
        (1, datetime(2012, 3, 7, 7, 5), 5000.0, "Y"), (1, datetime(2012, 3, 8, 7, 5), 9.0, "N"),
        (1, datetime(2012, 3, 10, 8, 5), 1.0, "Y"),  # Saturday
    ])
    got = {r.ts: (r.value, r.source) for r in se.hourly_load_filled(raw).collect()}
    assert len(got) == 5 * 24 + 2
    assert got[datetime(2012, 3, 5, 7)] == (2.0, "measured")
    assert got[datetime(2012, 3, 7, 7)] == got[datetime(2012, 3, 8, 7)] == (3.0, "day_type")
    assert got[datetime(2012, 3, 10, 7)] == (3.0, "hour") and got[datetime(2012, 3, 7, 8)] == (1.0, "hour")
    assert got[datetime(2012, 3, 7, 9)] == (None, "none")


def test_households_are_chains_of_links(spark):
    rng = random.Random(8)
    chain = [(i, i // 2 + 1000) for i in range(1, 60)] + [((i + 1) % 60 + 1, i // 2 + 1000) for i in range(0, 50, 2)]
    loose = [(rng.randrange(100, 160), rng.randrange(2000, 2060)) for _ in range(50)]
    star = [(i, 3000) for i in range(200, 240)]
    links = [*chain, *loose, *star, star[0]]
    group = {}
    for p, a in links:  # join the groups of both ends, again and again
        own = group.get(("p", p), {("p", p)}) | group.get(("a", a), {("a", a)})
        group.update(dict.fromkeys(own, own))
    rows = [(0, p, a, 5) for p, a in links] + [(7, 1, 0, 0), (0, 0, 4000, 0), (0, 900, 0, 0)]
    found = hh.linked_households(spark.createDataFrame(rows, SCHEMAS["channel_links"])).collect()
    want = set()
    for p, _ in links:
        channels = [n for kind, n in group["p", p] if kind == "p"]
        want.add((p, min(channels), len(channels), len(group["p", p]) - len(channels)))
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_corrections_move_a_month(spark):
    at, first, later = datetime(2012, 3, 5, 7, 5), datetime(2012, 4, 1), datetime(2012, 6, 1)
    row = lambda minute, value, flag, loaded, channel=1: ("R", channel, at + timedelta(minutes=minute), value, flag, "A", 2012, "f.csv", loaded)
    raw = spark.createDataFrame([
        row(0, 2.0, "Y", first), row(0, 2.0, "Y", first), row(0, 4.0, "Y", later),  # corrected, with a repeated row
        row(5, 6.0, "Y", first), row(5, 9.0, "N", later),  # withdrawn
        row(10, 1.0, "Y", later), row(15, 3.0, "Y", first), row(15, 3.0, "Y", later),
        row(0, 1.0, "Y", first, 2),
    ], READING)
    (found,) = rd.correction_impact(raw).collect()
    assert (found.profile_id, found.n_slots, found.n_changed, found.month_end) == (1, 4, 2, date(2012, 3, 31))
    assert found.mean_before == 3.0 and math.isclose(found.mean_after, 8 / 3)


def test_a_wrong_clock_is_found_by_its_shift(spark):
    curve = [1, 1, 1, 1, 2, 4, 6, 5, 3, 2, 2, 2, 3, 3, 2, 2, 3, 5, 8, 9, 7, 4, 2, 1]
    shifts = {1: 0, 2: 0, 3: 0, 4: 3, 5: -2}
    rows = [(p, 2012, datetime(2012, 3, 1, (h + s) % 24), float(v * p)) for p, s in shifts.items() for h, v in enumerate(curve)]
    rows += [(6, 2012, datetime(2012, 3, 1, h), 0.0) for h in range(24)] + [(7, 2012, datetime(2012, 3, 1), 1.0)]
    rows += [(1, 2013, datetime(2013, 3, 1, h), float(v)) for h, v in enumerate(curve)]
    hours = spark.createDataFrame(rows, "profile_id long, study_year int, bucket_start timestamp_ntz, own double")
    found = {(r.profile_id, r.study_year): r for r in se.clock_shifts(hours).collect()}
    assert sorted(found) == [*((p, 2012) for p in shifts)][:1] + [(1, 2013)] + [*((p, 2012) for p in shifts)][1:]
    assert {p: found[p, 2012].shift_hours for p in shifts} == shifts
    for p in shifts:
        own = np.roll(curve, shifts[p]) / np.mean(curve)
        others = np.mean([np.roll(curve, s) / np.mean(curve) for q, s in shifts.items() if q != p], axis=0)
        assert math.isclose(found[p, 2012].fit_unshifted, np.corrcoef(own, others)[0, 1], rel_tol=1e-9)
        assert math.isclose(found[p, 2012].best_fit, np.corrcoef(np.roll(own, -shifts[p]), others)[0, 1], rel_tol=1e-9)
    alone = found[1, 2013]
    assert (alone.n_others, alone.shift_hours, alone.best_fit, alone.fit_unshifted) == (0, None, None, None)
