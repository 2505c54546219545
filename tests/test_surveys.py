"""Survey and load jobs over a small made-up study, against values worked out by hand."""

import datetime as dt
import math

import pytest

import study
from wattline.config import PRICE_INDEX
from wattline.plans import builds, demand, loads, metering, sites, surveys


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return study.write(spark, str(tmp_path_factory.mktemp("study")))


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in rows.collect()}


def test_terms_resolve_by_year(spark, folder):
    found = surveys.term_resolution(spark, folder, ["income", "males", "geyserNumber", "floor area"]).collect()
    got = sorted((r.study_year, r.term, r.column_name, r.question_id, r.n_questions) for r in found if r.question_id is not None)
    assert got == [
        (1998, "floor area", "floor area", 307, 1), (1998, "income", "income", 300, 1),
        (1998, "males", "females aged 16 to 24", 310, 2), (1998, "males", "males aged 16 to 24", 309, 2),
        (2012, "floor area", "floor area", 609, 1), (2012, "geyserNumber", "geyserNumber", 601, 1),
        (2012, "males", "females aged 16 to 24", 611, 2), (2012, "males", "males aged 16 to 24", 610, 2),
    ]
    none = sorted((r.study_year, r.term, r.column_name, r.n_questions) for r in found if r.question_id is None)
    assert none == [(1998, "geyserNumber", "geyserNumber", 0), (2012, "income", "income", 0)]


@pytest.mark.parametrize("job, want", [
    (surveys.preset_appliances, {101: {"geyser": 1.0, "tv": 2.0, "iron": None}, 201: {"geyser": 1.0, "tv": 1.0}, 211: {"geyser": None, "tv": 3.0}}),
    (surveys.preset_broken_appliances, {201: {"geyser_broken": 1.0, "tv_broken": None}, 211: {"geyser_broken": None}}),
    (surveys.preset_usage, {201: {"geyser_use": "daily"}, 211: {"geyser_use": "9.0", "iron_use": None}}),
    (surveys.preset_binned_household, {
        101: {"monthly_income": "R1800-R3199", "water_access": "tap in yard", "roof_material": "Wood/Masonite board", "wall_material": "Brick", "cb_size": 20.0, "floor_area": "50-80", "district": "D1"},
        201: {"monthly_income": "R7800-R11599", "water_access": "tap inside house", "roof_material": "IBR/Corr.Iron/Zinc", "wall_material": "Blocks", "floor_area": "80-150"},
        211: {"monthly_income": None, "water_access": None, "floor_area": None},
    }),
    (surveys.preset_demographics, {
        101: {"monthly_income": 2785.52, "years_electrified": 5.0, "total_adults": 3.0, "total_pensioners": None, "municipality": "M1"},
        201: {"monthly_income": 11479.59, "floor_area": 100.0, "total_adults": 3.0, "total_unemployed": 1.0, "total_pensioners": 1.0, "total_children": 0.0},
        211: {"monthly_income": None, "total_adults": 1.0},
    }),
])
def test_presets(spark, folder, job, want):
    found = by(job(spark, folder), "profile_id")
    assert sorted(found) == sorted(want)
    for channel, values in want.items():
        assert {name: found[channel][name] for name in values} == values


def test_income_in_constant_prices(spark, folder):
    found = {r.answer_id: r.income_real for r in surveys.income_deflated(spark, folder).collect()}
    assert found == {1: round(1000 / PRICE_INDEX[1998], 2), 2: round(9000 / PRICE_INDEX[2012], 2), 3: None}


def test_extract_returns_text_answers_as_text(spark, folder):
    found = by(surveys.survey_extract(spark, folder, ["dwelling type", "earn per month", "no such term"]), "profile_id")
    assert {p: r["dwelling type"] for p, r in found.items()} == {101: "Hostel", 201: " Formal \n House ", 211: "  "}
    assert found[201]["earn per month"] == 9000.0 and found[101]["no such term"] is None and found[101]["province"] == "GP"


def test_answers_side_by_side(spark, folder):
    found = by(surveys.answer_search(spark, folder, "dwelling"), "answer_id")
    assert found == {
        1: {"answer_id": 1, "dwelling type": "Hostel", "floor area of dwelling": None},
        2: {"answer_id": 2, "dwelling type": " Formal \n House ", "floor area of dwelling": 100.0},
        3: {"answer_id": 3, "dwelling type": "  ", "floor area of dwelling": None},
    }


def test_feature_sets_join_on_all_keys(spark, folder):
    found = by(surveys.feature_set_merge(spark, folder), "profile_id")
    assert sorted(found) == [101, 201, 211]
    assert found[101]["tv"] == 2.0 and found[101]["geyser_use"] is None and found[201]["geyser_use"] == "daily"
    assert {r.profile_id for r in surveys.survey_features_year(spark, folder).collect()} == {201, 211}


def test_saved_features_have_narrow_types_and_are_reused(spark, folder, tmp_path):
    first = builds.survey_features_build(spark, folder, store=str(tmp_path))
    types = dict(first.dtypes)
    assert types["tv"] == "bigint" and types["geyser"] == "double" and [r.tv for r in first.collect()] == [2, 1, 3]
    again = builds.survey_features_build(spark, f"{folder}/gone", store=str(tmp_path))  # only what was saved is read
    assert again.schema == first.schema and again.collect() == first.collect()


def test_codebook_types_the_saved_answers(spark, folder, tmp_path):
    found = by(builds.survey_codebook(spark, folder, store=str(tmp_path)), "question_id")
    tv, income, business = found[603], found[600], found[1100]
    assert tv == {
        "question_id": 603, "questionnaire_id": 6, "n_answers": 2, "n_missing": 0, "n_distinct": 2, "min_value": 1.0,
        "max_value": 3.0, "top_value": 1.0, "n_zero": 0, "all_whole": True, "storage_type": "bigint",
    }
    assert (income["n_answers"], income["n_missing"], income["storage_type"]) == (1, 1, "double")
    assert (business["n_answers"], business["n_missing"], business["top_value"], business["all_whole"]) == (0, 0, None, None)
    saved = spark.read.parquet(f"{tmp_path}/number_answers/6")
    assert dict(saved.dtypes)["col_4"] == "bigint" and dict(saved.dtypes)["col_1"] == "double"
    assert {r.answer_id: (r.col_4, r.col_1) for r in saved.collect()} == {2: (1, 9000.0), 3: (3, None)}


def test_crosswalk_equals_all_pairs(spark, folder):
    key = lambda text: "".join(c for c in text.lower() if c.isalpha() or c.isdecimal())
    cut = lambda text: {text[i : i + 3] for i in range(max(len(text) - 2, 1))} if text else set()
    questions = {100 * f + i: (f, kind, cut(key(text))) for f, asked in study.QUESTIONS.items() if f < 10 for i, (text, kind, _) in enumerate(asked)}
    want = {}
    for q, (form, kind, own) in questions.items():
        other = 9 - form
        ranked = [(-len(own & p) / len(own | p), m) for m, (f, k, p) in questions.items() if f == other and k == kind and own & p]
        below, match = min(ranked, default=(0.0, None))
        want[q, other] = (match, -below)
    found = surveys.question_crosswalk(spark, folder).collect()
    assert {(r.question_id, r.other_questionnaire_id): (r.match_question_id, r.similarity) for r in found} == want
    assert want[307, 6][0] == 609 and want[303, 6] == (605, 1.0) and want[615, 3] == (None, 0.0)


def test_household_loads_beside_their_features(spark, folder):
    found = by(loads.household_load_dataset(spark, folder), "profile_id")
    assert sorted(found) == [101, 201, 211]
    assert found[101] == {
        "profile_id": 101, "study_year": 1998, "answer_id": 1, "n_hours": 2, "mean_kw": 1.5, "peak_kw": 2.0, "load_factor": 0.75,
        "income_real": 2785.52, "floor_area": 60.0, "n_appliances": 3.0, "dwelling": "hostel",
    }
    # The reading of 5000 kW is out of range, so its hour has no load.
    assert (found[201]["n_hours"], found[201]["peak_kw"], found[201]["dwelling"]) == (3, 10.0, "formal house")
    assert (found[211]["mean_kw"], found[211]["dwelling"], found[211]["n_appliances"]) == (3.5, None, 3.0)


def test_fewer_households_than_terms_still_fit(spark, folder):
    found = loads.household_load_outliers(spark, folder).collect()
    assert sorted(r.profile_id for r in found) == [101, 201]
    assert all(math.isclose(r.expected_kw, r.mean_kw, rel_tol=1e-9) and abs(r.residual_kw) < 1e-9 for r in found)


def test_peak_of_a_group_needs_half_its_channels(spark, folder):
    found = by(loads.group_peak_demand(spark, folder), "group_id")
    assert sorted(found) == [1, 2]
    # At 1:00 only one of three channels has a load, the highest of all.
    group = found[2]
    assert (group["peak_ts"], group["admd_kw"], group["n_channels"]) == (dt.datetime(2012, 2, 1, 2), 3.0, 2)
    assert math.isclose(group["own_peak_kw"], 16 / 3) and math.isclose(group["diversity"], 16 / 9)


def test_sites_provinces_and_their_demand(spark, folder):
    places = by(sites.household_index_geo(spark, folder), "profile_id")
    assert {p: (r["province"], r["lat"]) for p, r in places.items()} == {101: ("GP", 1.0), 201: ("GP", 1.5), 211: ("GP", 1.5), 221: ("GP", 1.5)}
    summary = by(sites.site_summary(spark, folder), "loc_name")
    assert (summary["Beta"]["n_channels"], summary["Beta"]["n_answers"], summary["Beta"]["first_year"]) == (3, 2, 2012)
    (centre,) = sites.province_centre(spark, folder).collect()
    assert (centre.province, centre.lat, centre.lon) == ("GP", 1.25, 0.75)
    power = by(demand.demand_by_province(spark, folder), "province", "study_year")
    assert power["GP", 1998]["kw_mean"] == 3.0 and power["GP", 2012]["n_channels"] == 3


def test_channel_power_reads_the_readings_once(spark, folder):
    plan = demand.channel_power(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("valid_flag") and len([line for line in plan.splitlines() if "FileScan" in line and "valid_flag" in line]) == 1


def test_matrix_of_the_first_channels(spark, folder):
    found = metering.profile_matrix(spark, folder, most=2)
    assert found.columns == ["ts", "value_101", "valid_101", "value_201", "valid_201"]
    assert by(found, "ts")[dt.datetime(1998, 2, 1, 0, 5)]["value_101"] == 10.0


def test_distinct_channels_and_quantiles_are_close(spark, folder):
    found = by(metering.distinct_channels_approx(spark, folder), "unit", "day")
    assert found["kW", dt.date(2012, 2, 1)]["n_channels"] == 3 and found["kW", dt.date(2012, 2, 1)]["n_rows"] == 7
    hours = by(metering.hourly_current_quantiles_approx(spark, folder), "daytype", "hour")
    assert hours["Sunday", 0]["p90"] == 10.0 and hours["Sunday", 0]["n"] == 1


def test_demand_tables_are_saved_by_year(spark, folder, tmp_path):
    built = builds.demand_tables_build(spark, folder, store=str(tmp_path)).collect()
    assert {(r.profile_id_i, r.study_year) for r in built} == {(101, 1998), (201, 2012), (211, 2012), (221, 2012)}
    stored = builds.read_demand_table(spark, str(tmp_path), "annual", 1998)
    assert [r.kw_mean for r in stored.collect()] == [3.0]


def test_estimates_come_from_the_first_level_with_enough_households(spark, tmp_path):
    """The small study with one more respondent, who has no meter and the first one's answers."""
    made = {name: (rows, schema) for name, rows, schema in study.tables()}
    made["respondents"][0].append((4, 3))
    for name in ("answer_numbers", "answer_texts"):
        rows = made[name][0]
        rows.append((4, *next(row for row in rows if row[0] == 1)[1:]))
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = lambda least: [tuple(r) for r in loads.unmetered_load_estimates(spark, str(tmp_path), least).collect()]
    assert found(1) == [(4, 1, 1, 1.5, 2.0)]
    ((answer, level, households, mean_kw, _),) = found(2)
    assert (answer, level, households) == (4, 4, 3) and math.isclose(mean_kw, (1.5 + 13 / 3 + 3.5) / 3)
    assert found(4) == [(4, None, 0, None, None)]


def test_rare_combinations_are_released_coarser_or_withheld(spark, folder, tmp_path):
    release = lambda least: [r.level for r in loads.household_release(spark, folder, least, str(tmp_path)).collect()]
    assert release(1) == [1, 1, 1]
    assert release(2) == []
    (counts,) = spark.read.parquet(f"{tmp_path}/household_release_counts").collect()
    assert (counts.n_released, counts.n_withheld) == (0, 3)
