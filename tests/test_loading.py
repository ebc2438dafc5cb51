"""CSV loaders against SQL, and literal lines with every kind of dirt."""

import math

import pytest

from sparkfit.plans import loading, loading_sql
from sparkfit.sources import csv_lines

from .compare import assert_matches, data_dir, duck

CASES = [
    ("load_regression_csv", loading_sql.REGRESSION_LINES),
    ("load_classification_csv", loading_sql.CLASSIFICATION_LINES),
    ("load_xy_csv", loading_sql.XY_LINES),
    ("load_vector_target_csv", loading_sql.VECTOR_TARGET_LINES),
    ("load_pairs_csv", loading_sql.PAIRS_LINES),
    ("csv_line_quarantine", loading_sql.REJECTED_LINES),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_loaders_match_sql(spark, name, sql):
    expected = duck(data_dir("sf0.1")).execute(sql).fetchdf()
    assert_matches(getattr(loading, name)(spark, data_dir("sf0.1")), expected, ["line_id"], rtol=0, atol=0)


def _lines(spark, name, lines):
    return spark.createDataFrame([(i + 1, name, i + 1, s) for i, s in enumerate(lines)],
                                 "line_id long, file_name string, line_no long, line string")


def test_regression_line_rules(spark):
    # made up for the test: one line per rule
    lines = ["1,2,3", "  # comment", "", " \t ", "1.5kg, 2e3 ,\t-.5\r", "nan,INF,-infinity,4",
             "x1,x2,y", " 1,2", "7", "1,,2", "1e,2.,3"]
    got = {r["line_no"]: r for r in csv_lines.parse_lines(_lines(spark, "up/regression_a.csv", lines)).collect()}
    assert got[1]["status"] == "ok" and got[1]["features"] == [1.0, 2.0] and got[1]["target"] == 3.0
    assert [got[i]["status"] for i in (2, 3, 4, 9)] == ["skip"] * 4
    assert got[5]["features"] == [1.5, 2000.0] and got[5]["target"] == -0.5
    assert math.isnan(got[6]["features"][0]) and got[6]["features"][1:] == [math.inf, -math.inf]
    assert got[7]["status"] == "bad_number" and got[8]["status"] == "bad_number"
    assert got[10]["features"] == [1.0] and got[10]["target"] == 2.0
    assert got[11]["features"] == [1.0, 2.0] and got[11]["target"] == 3.0


def test_classification_labels_and_polynomial_widths(spark):
    # made up for the test
    cls = {r["line_no"]: r for r in csv_lines.parse_lines(
        _lines(spark, "classification_x.csv", ["1,2,3.9", "1,2,-1", "1,2,.5", "1,2,abc"])).collect()}
    assert cls[1]["label"] == 3 and cls[2]["label"] == -1
    assert cls[3]["status"] == "bad_label" and cls[4]["status"] == "bad_number"
    poly = {r["line_no"]: r for r in csv_lines.parse_lines(
        _lines(spark, "a/b/polynomial_q.csv", ["1,2", "1,2,3", "1"])).collect()}
    assert poly[1]["status"] == "ok" and poly[2]["status"] == "skip" and poly[3]["status"] == "skip"


def test_pairs_keep_empty_fields_and_ignore_the_rest(spark):
    # made up for the test
    rows = {r["line_no"]: r for r in csv_lines.pairs_rows(
        _lines(spark, "pairs_z.csv", ["1,2,junk", "#3,4", ",5", "7", " 8kg , 9 "])).collect()}
    assert (rows[1]["x"], rows[1]["y"]) == (1.0, 2.0)
    assert 2 not in rows and 3 not in rows and 4 not in rows
    assert (rows[5]["x"], rows[5]["y"]) == (8.0, 9.0)
