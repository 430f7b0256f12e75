"""Laws of the key, duration and calendar expressions."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstar.functions.calendar import mark_text, mark_time, utc_month, utc_year
from civicstar.functions.durations import duration_minutes, rounded_ratio
from civicstar.functions.keys import surrogate_key
from civicstar.plans import star
from civicstar.sources import tables


def test_key_separates_null_and_boundaries(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([("a", None), (None, "a"), ("ab", "c"), ("a", "bc"),
                                (None, None), ("", None), ("", "")], schema)
    keys = [r.k for r in df.select(surrogate_key(schema, ["a", "b"]).alias("k")).collect()]
    assert len(set(keys)) == len(keys) and all(keys)


def test_key_doubles_and_times(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("t", T.TimestampType())])
    t0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    values = [(0.0, t0), (-0.0, t0), (0.1, t0), (0.1 + 1e-18, t0), (math.nextafter(0.1, 1), t0),
              (1e-300, t0), (0.0, t0 + dt.timedelta(microseconds=1))]
    assert values[3][0] == 0.1
    df = spark.createDataFrame(values, schema)
    keys = [r.k for r in df.select(surrogate_key(schema, ["x", "t"]).alias("k")).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3]
    assert len(set(keys)) == 5


def test_keys_equal_exactly_when_tuples_equal(spark, data_dir):
    rows = tables.read_request_rows(spark, f"{data_dir}/odd")
    for cols, key in ((star.LABELS, star.category_key()), (star.TIMES, star.date_key()),
                      (star.LOCATION, star.location_key())):
        keyed = rows.select(*cols, key.alias("k"))
        assert keyed.select(*cols).distinct().count() == keyed.select("k").distinct().count()
        assert keyed.select(*cols, "k").distinct().count() == keyed.select(*cols).distinct().count()


def test_durations_ignore_session_zone(spark):
    schema = "o timestamp, c timestamp"
    chicago = dt.timezone(dt.timedelta(hours=-5))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # Across the 2023-03-12 daylight-saving change: one real hour.
        o = dt.datetime(2023, 3, 12, 6, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(o, o + dt.timedelta(hours=1)),
                                    (dt.datetime(2023, 1, 1, 3, 0, tzinfo=dt.timezone.utc), None)],
                                   schema)
        out = df.select(duration_minutes(F.col("o"), F.col("c")).alias("m"),
                        utc_year(F.col("o")).alias("y"), utc_month(F.col("o")).alias("mo")).collect()
        assert (out[0].m, out[0].y, out[0].mo) == (60, 2023, 3)
        # 03:00 UTC on Jan 1 is still Dec 31 in Chicago; the UTC year is 2023.
        assert (out[1].m, out[1].y, out[1].mo) == (None, 2023, 1)
        assert chicago
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rounding_is_exact_half_away_from_zero(spark):
    values = [36, -36, 1, -1, 30, 90, -90, 0, 21, 720, None]
    df = spark.createDataFrame([(v,) for v in values], "m bigint")
    out = df.select(rounded_ratio(F.col("m"), 60).alias("h"),
                    rounded_ratio(F.col("m"), 1440).alias("d")).collect()
    from decimal import ROUND_HALF_UP, Decimal
    for v, r in zip(values, out):
        if v is None:
            assert r.h is None and r.d is None
            continue
        for got, div in ((r.h, 60), (r.d, 1440)):
            q = (Decimal(abs(v)) / Decimal(div)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            want = float(q) * (1 if v >= 0 else -1) + 0.0
            assert got == want and str(got) != "-0.0", (v, div, got, want)


def test_mark_floors_to_second(spark):
    df = spark.createDataFrame([(1693568632999,), (0,)], "m bigint")
    out = df.select(mark_time(F.col("m")).alias("t"), mark_text(F.col("m")).alias("s")).collect()
    assert out[0].s == "2023-09-01 11:43:52"
    assert out[0].t == dt.datetime(2023, 9, 1, 11, 43, 52)
    assert out[1].s == "1970-01-01 00:00:00"
