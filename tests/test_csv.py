"""CSV deliveries: columns matched by name, values kept whole, and what is refused."""

import datetime as dt
import gzip
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import study
from wattline.operators import loads
from wattline.sources import csvfiles, exports
from wattline.sources.tables import SCHEMAS


def deliver(root, name, text):
    path = f"{root}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if name.endswith(".gz") else open)(path, "wt", encoding="utf-8", newline="") as file:
        file.write(text)


def test_raw_tree_by_header_and_folder(spark, tmp_path):
    root = f"{tmp_path}/raw 1"  # made-up deliveries in three column orders
    deliver(root, "A/2012/2012-1_G1.csv", "RecorderID,ProfileID,Datefield,Unitsread,Valid\nR1 ,7,2013-01-01 00:00:00.500000,1.5,Y \nR1 ,7,2013-01-01 00:00:00.500000,1.5,Y \n")
    deliver(root, "A/2012/more/[x] {y}.csv", "Valid,Unitsread,Datefield,Extra,ProfileID,RecorderID\ny,NaN,2012-01-01 00:04:59.7,zz,8,R2\n,,2012-01-01 00:05:00,,8,\n")
    deliver(root, "kW/2011/a.csv.gz", "\ufeffProfileID,RecorderID,Datefield,Unitsread,Valid\n9,R3,2011-05-05 00:00:01.5,-2,\tY\n")
    deliver(root, "kW/2011/empty.csv", "")
    deliver(root, "kW/2011/_SUCCESS", "")
    one = ("R1 ", 7, dt.datetime(2013, 1, 1), 1.5, 1, "A", 2012)
    want = [one, one, ("R2", 8, dt.datetime(2012, 1, 1, 0, 5), None, 0, "A", 2012), (None, 8, dt.datetime(2012, 1, 1, 0, 5), None, 0, "A", 2012),
            ("R3", 9, dt.datetime(2011, 5, 5, 0, 0, 2), -2.0, 1, "kW", 2011)]
    found = csvfiles.read_raw_tree(spark, root)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert csvfiles.read_raw_tree(spark, root, ["kW"], [2011, 2012]).count() == 1
    assert csvfiles.read_raw_tree(spark, root, ["V"]).count() == csvfiles.read_raw_tree(spark, root, years=[1999]).count() == 0
    with pytest.raises(ValueError, match="unknown unit W"):
        csvfiles.read_raw_tree(spark, root, ["A", "W"])


def test_missing_column_and_unfit_value_are_errors(spark, tmp_path):
    deliver(tmp_path, "A/2012/a.csv", "RecorderID,ProfileID,Datefield,Valid\nR,1,2012-01-01 00:00:00,Y\n")
    with pytest.raises(ValueError, match="no column Unitsread"):
        csvfiles.read_raw_tree(spark, str(tmp_path))
    deliver(tmp_path, "b/b.csv", "n\n1\nx\n")
    with pytest.raises(Exception, match="(?i)malformed|cannot_parse"):
        csvfiles.read_csv(spark, [f"{tmp_path}/b/b.csv"], T.StructType([T.StructField("n", T.LongType())])).collect()


def test_exports_become_typed_tables_without_loss(spark, tmp_path):
    texts = ['  "quoted", with\ncommas and a \\ ', "é²\r\nline", "", " ", None, "Same", "same", "Same"]
    rows = {"answer_texts": [(i, t, None) for i, t in enumerate(texts)], "answer_numbers": [(1, 0.1 + 0.2), (2, float("nan")), (3, -0.0), (4, 0.0), (5, None)]}
    schemas = {"answer_texts": "answer_id bigint, col_1 string, col_12 string", "answer_numbers": "answer_id bigint, col_3 double"}
    made = {name: (values, schema) for name, values, schema in study.tables()} | {name: (rows[name], schemas[name]) for name in rows}
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}
    for name in exports.TABLES:
        values, schema = made[name]
        table = spark.createDataFrame(values, schema).withColumn("not_declared", F.lit("x"))
        table.select(*reversed(table.columns)).write.options(**options).csv(f"{tmp_path}/in/{name}.csv")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in exports.import_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    saved = spark.read.parquet(f"{tmp_path}/out/answer_texts.parquet")
    assert {r.answer_id: r.col_1 for r in saved.collect()} == {i: t or None for i, t in enumerate(texts)}
    assert {r.answer_id: r.col_3 for r in spark.read.parquet(f"{tmp_path}/out/answer_numbers.parquet").collect()} == {1: 0.1 + 0.2, 2: None, 3: 0.0, 4: 0.0, 5: None}
    assert report["answer_texts", "col_1"] == ("string", 8, 6, 5, len(texts[0])) and report["answer_texts", "col_12"] == ("string", 8, 0, 0, None)
    assert report["answer_numbers", "col_3"] == ("double", 5, 3, 2, None)
    assert {c for t, c in report if t == "study_groups"} == set(SCHEMAS["study_groups"].names)


def test_least_squares_with_dependent_columns(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 2)) * [1e6, 1e-3] + [5e7, 2.0]
    y = x @ [2e-6, 300.0] + rng.normal(size=40)
    columns = np.column_stack([y, x, x @ [1.0, 1e9], np.full(40, 7.0)])  # one depends on others, one is constant
    rows = spark.createDataFrame([tuple(map(float, row)) for row in columns], "y double, a double, b double, c double, d double")
    found = sorted((r.y, r.fitted) for r in loads.least_squares(rows, "y", ["a", "b", "c", "d"]).collect())
    plain = np.column_stack([np.ones(40), (x - x.mean(axis=0)) / x.std(axis=0)])
    want = plain @ np.linalg.lstsq(plain, y, rcond=None)[0]
    assert np.allclose([f for _, f in found], want[np.argsort(y)], atol=1e-6)
    assert abs(sum(a - b for a, b in found)) < 1e-6
    assert loads.least_squares(rows.limit(0), "y", ["a"]).count() == 0
