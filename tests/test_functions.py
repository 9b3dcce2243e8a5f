"""Column functions on hand-made values, including malformed ones."""

import datetime


from flatcast.functions import features as fx
from flatcast.functions import parsing
from flatcast.operators import cleaning
from flatcast.operators import panel as pn


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_parse_month(spark):
    values = ["2017-01", " 2017-01 ", "2017-01-15", "2011-02-30", "2011-00", "1999-13", "Mar 2005", "1997/04",
              "20O8-06", "", "NA", None, "2017-1"]
    got = [r.m for r in _one_column(spark, values).select(parsing.parse_month("t").alias("m")).collect()]
    d = datetime.date
    assert got == [d(2017, 1, 1), d(2017, 1, 1), d(2017, 1, 15), None, None, None, None, None, None, None, None,
                   None, None]


def test_parse_decimal(spark):
    values = [" 85 ", "1e2", "85sqm", "1,000", "19 86", "-", "TBC", "+5", ".5", "5.", "NaN", "nan", "null",
              "", None, "1986.0", "12d", "Infinity", "-3.5E-1"]
    got = [r.v for r in _one_column(spark, values).select(parsing.parse_decimal("t").alias("v")).collect()]
    assert got == [85.0, 100.0, None, None, None, None, None, 5.0, 0.5, 5.0, None, None, None, None, None,
                   1986.0, None, None, -0.35]


def test_parse_whole_truncates(spark):
    got = [r.v for r in _one_column(spark, ["1986.0", "1986.9", "-3.7", "1e30", "n/a"])
           .select(parsing.parse_whole("t").alias("v")).collect()]
    assert got == [1986, 1986, -3, None, None]


def test_missing_markers_only_exact(spark):
    values = ["NA", " NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "", " ", "na"]
    got = [r.v for r in _one_column(spark, values).select(parsing.missing_to_null("t").alias("v")).collect()]
    assert got == [None, " NA", None, None, None, None, None, None, None, None, None, None, " ", "na"]


def test_storey_bounds_and_midpoint(spark):
    values = ["04 TO 06", "B1 TO 03", "10-12", "12 TO 00", "07", "GROUND", "", None, "01 TO 05"]
    df = _one_column(spark, values).select(fx.storey_low("t").alias("lo"), fx.storey_high("t").alias("hi"))
    got = [(r.lo, r.hi, r.mid) for r in df.select("lo", "hi", fx.storey_midpoint("lo", "hi").alias("mid")).collect()]
    assert got == [(4, 6, 5.0), (1, 3, 2.0), (10, 12, 11.0), (12, 0, 12.0), (None, None, None),
                   (None, None, None), (None, None, None), (None, None, None), (1, 5, 3.0)]


def test_area_category_and_unit_price(spark):
    df = spark.createDataFrame([(69.9, 100.0), (70.0, 0.0), (99.9, 50.0), (100.0, 200.0), (None, 10.0)],
                               "area double, price double")
    got = [(r.c, r.p) for r in df.select(fx.area_category("area").alias("c"),
                                         fx.unit_price("price", "area").alias("p")).collect()]
    assert got[0][0] == "small" and got[1] == ("medium", 0.0) and got[2][0] == "medium"
    assert got[3] == ("large", 2.0) and got[4] == ("large", None)
    zero = spark.createDataFrame([(0.0, 5.0)], "area double, price double")
    assert zero.select(fx.unit_price("price", "area").alias("p")).first().p is None


def test_log_area_and_clamp(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (-2.0,), (None,)], "a double")
    got = [r.v for r in df.select(fx.log_area("a").alias("v")).collect()]
    assert got == [0.0, None, None, None]
    df = spark.createDataFrame([(10.0,), (200.0,), (None,)], "x double")
    assert [r.v for r in df.select(fx.clamp("x", 35.0, 160.0).alias("v")).collect()] == [35.0, 160.0, None]


def test_normalize_types_casts_other_types_to_text(spark):
    df = spark.createDataFrame([(True, [1, 2], 3, 4.5, datetime.date(2020, 1, 1), "s", 7)],
                               "b boolean, a array<int>, i int, d double, dt date, s string, l bigint")
    out = cleaning.normalize_types(df)
    assert dict(out.dtypes) == {"b": "string", "a": "string", "i": "int", "d": "double", "dt": "date",
                                "s": "string", "l": "bigint"}
    assert out.first().b == "true"


def test_require_history(spark):
    rows = [("A", datetime.date(2020, m, 1), 1.0) for m in (1, 2, 3)] + [("B", datetime.date(2020, 1, 1), 2.0)]
    panel = spark.createDataFrame(rows, "town string, year_month date, resale_price double")
    assert sorted({r.town for r in pn.require_history(panel).collect()}) == ["A"]
    assert pn.require_history(panel).count() == 3
