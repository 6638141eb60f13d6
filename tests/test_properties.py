"""Properties: results independent of time zone, partitioning and input order; cleansing laws."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import oracle
from unifeed.functions import cleanse as C
from unifeed.plans.layers import Layers


def golden_rows(spark, tables):
    L = Layers(spark, tables)
    return oracle.rows_of_spark(L.golden_with_ids.drop("winner_source", "winner_member_id"))


def test_golden_independent_of_zone_and_partitioning(spark, sf001):
    base = golden_rows(spark, sf001)
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert golden_rows(spark, sf001) == base
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert golden_rows(spark, sf001) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_golden_independent_of_input_order(spark, sf001, tmp_path):
    base = golden_rows(spark, sf001)
    shuffled = str(tmp_path)
    for t in ["legacy_members", "partner_members", "api_members", "deliveries"]:
        (spark.read.parquet(f"{sf001}/{t}.parquet").orderBy(F.rand(7)).repartition(5)
         .write.parquet(f"{shuffled}/{t}.parquet"))
    assert golden_rows(spark, shuffled) == base


# With letters whose other case is longer than one character.
names = st.text(alphabet=st.sampled_from(list("abcXYZ éÉ'-. \t3") + ["ö", "Ø", "ñ", "Ï", "ß", "İ", "ŉ"]), max_size=12)


@settings(max_examples=3, deadline=None)
@given(st.lists(names, min_size=60, max_size=60))
def test_clean_name_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    once = C.clean_name("raw")
    out = df.select("raw", once.alias("c1")).select("raw", "c1", C.clean_name("c1").alias("c2")).collect()
    for r in out:
        assert r["c2"] == r["c1"]
        assert not r["c1"].startswith(" ") and not r["c1"].endswith(" ")
        assert r["c1"].lower() == r["raw"].strip(" ").lower()
