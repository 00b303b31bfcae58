"""Field readers over schemaless JSON text."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from routehouse.functions import jsonpaths as J


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(J.parse_object("t")).alias("x")).collect()]


def test_canonical_payload_ignores_key_order_and_spacing(spark):
    texts = ['{"_id": "a", "name": "X", "n": null, "z": {"y": 2, "x": [1, {"q": 1, "p": 2}]}}',
             '{"z":{"x":[1,{"p":2,"q":1}],"y":2},"n":null,"name":"X","_id":"a"}',
             '{"_id": "a", "name": "x", "n": null, "z": {"y": 2, "x": [1, {"q": 1, "p": 2}]}}']
    out = one_column(spark, texts, lambda o: J.payload(o, ["_id"]))
    assert out[0] == out[1]
    assert out[0] != out[2]  # case counts
    assert '"n":null' in out[0]


def test_invalid_or_non_object_text_gives_null(spark):
    # Deliberately truncated and non-object texts, made up for the test.
    texts = ['{"_id": "a", "name": "tr', "[1, 2]", '"text"', ""]
    assert one_column(spark, texts, lambda o: o.isNull()) == [True, True, True, True]


def test_string_id_must_be_a_string(spark):
    out = one_column(spark, ['{"_id": "a"}', '{"_id": 5}', '{"_id": null}', '{}'],
                     lambda o: J.as_string(J.field(o, "_id")))
    assert out == ["a", None, None, None]


def test_integer_rejects_fractions(spark):
    out = one_column(spark, ['{"r": 4}', '{"r": "5"}', '{"r": "4.5"}', '{"r": 4.5}', '{"r": null}', '{}'],
                     lambda o: J.integer(J.field(o, "r")))
    assert out == [4, 5, None, None, None, None]


def test_money_rounds_half_away_from_zero_and_rejects_overflow(spark):
    out = one_column(spark, ['{"s": 1.005}', '{"s": "2900"}', '{"s": -1.005}', '{"s": 1234567890123}',
                             '{"s": "abc"}', '{"s": true}'],
                     lambda o: J.money(J.field(o, "s")))
    assert out == [Decimal("1.01"), Decimal("2900.00"), Decimal("-1.01"), None, None, None]


def test_extended_json_dates_in_both_forms(spark):
    out = one_column(spark, ['{"u": {"$date": "2022-11-10T18:36:55.147Z"}}', '{"u": {"$date": 1632971153067}}',
                             '{"u": {"$date": "soon"}}', '{"u": "2022-01-01"}'],
                     lambda o: J.ext_date(J.field(o, "u")))
    assert out == [datetime(2022, 11, 10, 18, 36, 55, 147000), datetime(2021, 9, 30, 3, 5, 53, 67000), None, None]


def test_plain_json_unwraps_ids_and_dates(spark):
    # Made-up document for the test, with an apostrophe, a boolean, a null and nested wrappers.
    text = ('{"_id": {"$oid": "abc"}, "name": "O\'Neil", "vip": true, "login": null, '
            '"menu": [{"_id": {"$oid": "m1"}}], "reg": {"$date": 1632971153067}, "d": {"$date": "2022-01-02T03:04:05Z"}}')
    out = one_column(spark, [text], lambda o: J.plain_json(J.payload(o, ["_id"])))[0]
    import json
    assert json.loads(out) == {"name": "O'Neil", "vip": True, "login": None, "menu": [{"_id": "m1"}],
                               "reg": "2021-09-30 03:05:53.067", "d": "2022-01-02 03:04:05.000"}


def test_date_filter_reaches_the_parquet_scan(spark, small):
    from routehouse.sources.raw import read_raw
    df = read_raw(spark, small, "delivery_feed").where(F.col("window_start") >= F.lit(datetime(2023, 1, 1)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "window_start" in plan.split("PushedFilters")[1][:200]
