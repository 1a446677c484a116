"""Hand-worked clinic cases on small rows built by the test (all made up)."""

import datetime as dt
from decimal import Decimal

from strata.operators import clinic


def _clinic_rows(spark, rows):
    return spark.createDataFrame(
        rows, "patient_id long, patient_name string, patient_gender string, patient_age int, "
              "dept_id long, dept_name string, doctor_id string, doctor_name string, "
              "visit_date date, diagnosis string, fee decimal(10,2), dt string")


def test_interval_rounding_and_favourites(spark):
    d = dt.date
    rows = [(1, "A*", "男", 30, 3, "a", "D1", "x", d(2026, 1, 1), "flu", Decimal("10.00"), "2026-01-01"),
            (1, "A*", "男", 30, 3, "a", "D1", "x", d(2026, 1, 2), None, Decimal("10.01"), "2026-01-02"),
            (1, "A*", "男", 30, 9, "b", "D2", "y", d(2026, 1, 4), None, Decimal("10.00"), "2026-01-04"),
            (1, "A*", "男", 30, 9, "b", "D2", "y", d(2026, 1, 4), "flu", None, "2026-01-04")]
    c = _clinic_rows(spark, rows)
    stats = clinic.patient_visit_stats(c).collect()[0]
    assert stats.avg_visit_interval == 2 and stats.visit_days_count == 3
    assert stats.total_fee == Decimal("30.01") and stats.avg_fee_per_visit == Decimal("10.00")
    assert clinic.frequent_department(c).collect()[0].frequent_dept_id == 9
    assert clinic.frequent_doctor(c).collect()[0].frequent_doctor_id == "D2"
    diag = clinic.main_diagnosis(c).collect()[0]
    assert diag.main_diagnosis == "flu" and diag.diagnosis_count == 2
    rx = spark.createDataFrame([], "patient_id long, prescription_id long, quantity int, "
                                   "visit_date date")
    summary = clinic.patient_summary(c, rx).collect()[0]
    assert summary.total_prescription_count is None
    dated = clinic.patient_summary_for_date(c, rx, "2026-01-04").collect()[0]
    assert dated.avg_visit_interval == 1 and dated.total_prescription_count == 0
    assert dated.frequent_dept_id == 9 and dated.age_group == "30-44岁"


def test_null_diagnosis_wins_only_outright(spark):
    d = dt.date(2026, 1, 1)
    rows = [(1, "A*", "男", 30, 3, "a", "D1", "x", d, None, None, "x"),
            (1, "A*", "男", 30, 3, "a", "D1", "x", d, None, None, "x"),
            (1, "A*", "男", 30, 3, "a", "D1", "x", d, "cold", None, "x"),
            (2, "B*", "女", 70, None, None, None, None, d, None, None, "x"),
            (2, "B*", "女", 70, 4, "z", "D9", "q", d, "a", None, "x")]
    got = {r.patient_id: r.main_diagnosis
           for r in clinic.main_diagnosis(_clinic_rows(spark, rows)).collect()}
    assert got == {1: None, 2: "a"}
    dept = {r.patient_id: r.frequent_dept_id
            for r in clinic.frequent_department(_clinic_rows(spark, rows)).collect()}
    assert dept == {1: 3, 2: 4}


def test_ranked_favourite_department_equals_aggregate(spark):
    import support
    from strata.plans import clinic as jobs

    c = jobs.dwd_clinic(spark, support.data_dir("sf0.01"))
    a = sorted(map(tuple, clinic.frequent_department(c).collect()), key=str)
    b = sorted(map(tuple, clinic.frequent_department_ranked(c).collect()), key=str)
    assert a == b
    d = dt.date(2026, 1, 1)
    rows = [(1, "A*", "男", 30, 3, "a", "D1", "x", d, None, None, "x")] * 2 + \
           [(1, "A*", "男", 30, 9, "b", "D1", "x", d, None, None, "x")] * 2
    tie = _clinic_rows(spark, rows)
    assert clinic.frequent_department_ranked(tie).collect()[0].frequent_dept_id == 9
