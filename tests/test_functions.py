import datetime as dt

from pyspark.sql import functions as F

from chainsieve.config import Window
from chainsieve.functions.columns import (byte_diversity, in_window, is_address, log_tvl,
                                          normalize_address, normalize_chain, raw_to_double)
from chainsieve.functions.vectorized import byte_diversity_fast
from tests.rows import ts


def test_byte_diversity_counts_distinct_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\xff\x00"),), (bytearray(b""),),
                                (bytearray(bytes(range(256)) * 2),)], "code binary")
    got = [r[0] for r in df.select(byte_diversity("code")).collect()]
    assert got == [2, 0, 256]


def test_batched_byte_diversity_equals_the_expression(spark):
    rows = [(bytearray(b"\x00\xff\x00"),), (bytearray(b""),), (None,),
            (bytearray(bytes(range(256)) * 2),), (bytearray(b"\x60\x80\x60\x40" * 500),)]
    df = spark.createDataFrame(rows, "code binary").repartition(3)
    got = df.select(byte_diversity("code").alias("a"), byte_diversity_fast("code").alias("b")).collect()
    assert sorted((r.a, r.b) for r in got if r.b is not None) == [(0, 0), (2, 2), (3, 3), (256, 256)]
    assert [r.b for r in got if r.a is None] == [None]


def test_window_is_half_open(spark):
    w = Window(ts(2020, 1, 1), ts(2026, 4, 1))
    df = spark.createDataFrame([(ts(2020, 1, 1),), (ts(2026, 4, 1),),
                                (dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    assert [r[0] for r in df.select(in_window("t", w)).collect()] == [True, False, True]


def test_chain_and_address_normalization(spark):
    # made-up raw incident spellings
    df = spark.createDataFrame([("  Mainnet\t", " 0xAbC0000000000000000000000000000000000001 "),
                                ("BSC", "0x12"), ("polygon", None)], "c string, a string")
    rows = df.select(normalize_chain("c"), normalize_address("a"),
                     is_address(normalize_address("a"))).collect()
    assert rows[0] == ("ethereum", "0xabc0000000000000000000000000000000000001", True)
    assert rows[1][0] == "bnb" and rows[1][2] is False
    assert rows[2][0] is None and rows[2][2] is False


def test_raw_amounts_stay_finite_near_2_pow_200(spark):
    big = str(2 ** 200)
    df = spark.createDataFrame([(big,), ("12",), ("not a number",)], "v string")
    got = [r[0] for r in df.select(raw_to_double("v")).collect()]
    assert got[0] == float(2 ** 200) and got[1] == 12.0 and got[2] is None


def test_log_tvl_is_zero_without_value(spark):
    df = spark.createDataFrame([(0.0,), (999.0,), (-5.0,)], "t double")
    got = [r[0] for r in df.select(log_tvl(F.col("t"))).collect()]
    assert got == [0.0, 3.0, 0.0]
