"""Column expressions on small hand-built rows, including odd ones."""

import datetime as dt
from decimal import Decimal


from strata.functions import (age_group, completed_years, iso_weekday_text, leading_hour,
                              mask_id_card, mask_name, mask_phone, normalize_code, ratio,
                              standard_gender, stock_band)


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_normalize_code_strips_controls_and_upper_cases(spark):
    got = _one(spark, normalize_code("s"), [(" paid",), ("Paid\t",), ("\tpaid\n ",), (None,), ("",)],
               "s string")
    assert got == ["PAID", "PAID", "PAID", None, ""]


def test_mask_name(spark):
    # Made-up names for the test.
    got = _one(spark, mask_name("s"), [("A",), ("AB",), ("ABCD",), ("王小明",), ("",), (None,)],
               "s string")
    assert got == [None, "A*", "A**D", "王*明", None, None]


def test_mask_id_and_phone(spark):
    # Made-up identity numbers and phones for the test.
    rows = [("110101199003071234", "13812345678"), ("11010119900307", "138"), (None, None)]
    df = spark.createDataFrame(rows, "i string, p string")
    got = df.select(mask_id_card("i"), mask_phone("p")).collect()
    assert [tuple(r) for r in got] == [("110101********1234", "138****5678"),
                                      ("110101********", "138****"), (None, None)]


def test_standard_gender_compares_exactly(spark):
    rows = [(x,) for x in ["1", "男", "male", "2", "女", "female", "Male", " 1", "", None, "M"]]
    got = _one(spark, standard_gender("g"), rows, "g string")
    assert got == ["男", "男", "男", "女", "女", "女", "其他", "其他", "其他", "其他", "其他"]


def test_bands(spark):
    rows = [(x,) for x in [None, 0, 9, 10, 99, 100]]
    assert _one(spark, stock_band("s"), rows, "s int") == [
        "库存充足", "即将缺货", "即将缺货", "库存紧张", "库存紧张", "库存充足"]
    rows = [(x,) for x in [None, 17, 18, 29, 30, 44, 45, 59, 60]]
    assert _one(spark, age_group("a"), rows, "a int") == [
        "60岁及以上", "0-17岁", "18-29岁", "18-29岁", "30-44岁", "30-44岁", "45-59岁",
        "45-59岁", "60岁及以上"]


def test_completed_years_leap_day(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2023, 2, 28)), (dt.date(2000, 2, 29), dt.date(2023, 2, 27)),
            (dt.date(2000, 2, 29), dt.date(2024, 2, 28)), (dt.date(2000, 2, 29), dt.date(2024, 2, 29)),
            (dt.date(1990, 12, 31), dt.date(2026, 9, 30)), (None, dt.date(2026, 9, 30))]
    got = _one(spark, completed_years("b", "a"), rows, "b date, a date")
    assert got == [23, 22, 23, 24, 35, None]


def test_visit_time_parts(spark):
    rows = [("10:20:47", dt.date(2025, 2, 13)), ("8:18", dt.date(2025, 2, 16)), (None, None)]
    df = spark.createDataFrame(rows, "t string, d date")
    got = [tuple(r) for r in df.select(leading_hour("t"), iso_weekday_text("d")).collect()]
    assert got == [(10, "4"), (None, "7"), (None, None)]


def test_ratio_half_up_exact(spark):
    rows = [(3, 20000), (1, 3), (2, 3), (5, 0), (None, 4), (1, 8), (-1, 8), (32, 1)]
    got = _one(spark, ratio("n", "d", 4), rows, "n long, d long")
    assert got == [Decimal("0.0002"), Decimal("0.3333"), Decimal("0.6667"), Decimal("0"),
                   None, Decimal("0.1250"), Decimal("-0.1250"), Decimal("32.0000")]
    nullable = _one(spark, ratio("n", "d", 4, on_zero=None), [(5, 0)], "n long, d long")
    assert nullable == [None]


def test_typed_product_attrs(spark):
    from strata.functions.text import typed_product_attrs

    rows = [("101", "12.5"), ("null", ""), (None, "abc"), ("7", None)]
    df = spark.createDataFrame(rows, "c string, p string")
    cat, price = typed_product_attrs("c", "p")
    got = [tuple(r) for r in df.select(cat, price).collect()]
    assert got == [(101, Decimal("12.50")), (None, None), (None, Decimal("0.00")), (7, None)]
