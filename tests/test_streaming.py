"""The availableNow streaming jobs on landing folders built here: progress
survives a restart, a late file repairs its own year only, and a rerun with no
new files changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs
from salesmart.plans.settings import Settings
from salesmart.sources.schemas import ERP_EXPORT_SCHEMA, MARKET_EXPORT_SCHEMA
from salesmart.sources.warehouse import read_fact
from salesmart.streaming import landing as streaming
from salesmart.streaming.landing import (
    Landing,
    alert_late_files,
    keep_fact_current,
    keep_monthly_totals,
    read_late_file_alerts,
    read_monthly_totals,
)

SETTINGS = Settings(in_house="Own", first_year=2019, last_year=2020)
MARKET_HEADER = "year,month_name,sales,region_id,product_id\n"


def put(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def build(spark, root):
    landing = Landing(erp_root=f"{root}/erp", market_root=f"{root}/market", max_files_per_trigger=1)
    os.makedirs(landing.erp_root)
    os.makedirs(landing.market_root)
    product = spark.createDataFrame([(1, "Regular", "Tea Mint", "Tea Mint", "Own"),
                                     (3, "Regular", "Cola", "Cola", "Other")],
                                    "product_id long, category string, product string, brand string, "
                                    "producer string")
    region = spark.createDataFrame([(10, "A", None)], "region_id long, country string, region string")
    store = f"{root}/store"
    dims = jobs.build_dimensions(spark, product, region, store, SETTINGS)
    return landing, store, dims


def fact_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_stream_survives_restarts_and_late_files(spark, scratch):
    landing, store, dims = build(spark, scratch)
    checkpoint = f"{scratch}/checkpoint"
    put(landing.market_root, "201901/a.csv", MARKET_HEADER + "2019,Jan,10,10,3\n")
    put(landing.market_root, "201903/a.csv", MARKET_HEADER + "2019,Mar,30,10,3\n")
    put(landing.erp_root, "2020/erpsales_202001.csv", "2020,Jan,A,Regular,Mint,,MINT,Tea,7\n")
    keep_fact_current(spark, landing, store, checkpoint, SETTINGS)
    march = read_fact(spark, store).where("month_id = 3").first()
    assert march.ytd_sales is None                      # February is missing
    january_2020 = read_fact(spark, store).where("month_id = 13").first()

    put(landing.market_root, "201902/late.csv", MARKET_HEADER + "2019,Feb,20,10,3\n")
    keep_fact_current(spark, landing, store, checkpoint, SETTINGS)
    march = read_fact(spark, store).where("month_id = 3").first()
    assert march.ytd_sales == 60.0 and march.mom_pct == 50.0
    assert read_fact(spark, store).where("month_id = 13").first() == january_2020   # next year untouched

    before = fact_rows(read_fact(spark, store))
    keep_fact_current(spark, landing, store, checkpoint, SETTINGS)                   # nothing new
    assert fact_rows(read_fact(spark, store)) == before

    erp = spark.read.schema(ERP_EXPORT_SCHEMA).csv(landing.erp_root, recursiveFileLookup=True)
    market = spark.read.schema(MARKET_EXPORT_SCHEMA).csv(landing.market_root, header=True,
                                                        recursiveFileLookup=True)
    assert before == fact_rows(jobs.sales_fact(erp, market, dims))


def test_monthly_totals_stream_counts_each_file_once(spark, scratch):
    landing, store, dims = build(spark, scratch)
    checkpoint, table = f"{scratch}/checkpoint", f"{scratch}/totals"
    put(landing.market_root, "201901/a.csv", MARKET_HEADER + "2019,Jan,1,10,3\n2019,Jan,1,10,3\n")
    keep_monthly_totals(spark, landing, dims, table, checkpoint)
    keep_monthly_totals(spark, landing, dims, table, checkpoint)
    put(landing.market_root, "201901/resend/a.csv", MARKET_HEADER + "2019,Jan,1,10,3\n2019,Jan,NaN,10,3\n")
    put(landing.market_root, "202002/b.CSV", MARKET_HEADER + "2020,Feb,5,10,3\n")
    keep_monthly_totals(spark, landing, dims, table, checkpoint)
    got = {(r.year, r.month_name): r.sales for r in read_monthly_totals(spark, table).collect()}
    assert got == {(2019, "Jan"): 3.0, (2020, "Feb"): 5.0}
    assert read_monthly_totals(spark, table).where(F.col("year") == 2019).count() == 1


def test_new_checkpoint_beside_older_totals_is_refused(spark, scratch):
    landing, _, dims = build(spark, scratch)
    table = f"{scratch}/totals"
    for month, name in (("201901", "Jan"), ("201902", "Feb"), ("201903", "Mar")):
        put(landing.market_root, f"{month}/a.csv", MARKET_HEADER + f"2019,{name},1,10,3\n")
    keep_monthly_totals(spark, landing, dims, table, f"{scratch}/checkpoint")
    before = fact_rows(read_monthly_totals(spark, table))
    with pytest.raises(Exception, match="another checkpoint"):
        keep_monthly_totals(spark, landing, dims, table, f"{scratch}/other")
    assert len(before) == 3 and fact_rows(read_monthly_totals(spark, table)) == before


def test_late_file_alerts_do_not_depend_on_batches(spark, scratch):
    from dataclasses import replace
    landing, store, _ = build(spark, scratch)
    # The late file is the older one on disk, so single-file batches meet it first.
    for name, month, age in (("late.csv", "Jan", 100), ("first.csv", "Mar", 50)):
        put(landing.market_root, name, MARKET_HEADER + f"2019,{month},1,10,3\n")
        os.utime(f"{landing.market_root}/{name}", (1_600_000_000 - age,) * 2)
    landed = spark.sql("SELECT 'first.csv' AS file_path, timestamp_ntz'2019-04-02 00:00:00' AS landed_at")
    for cap in (1, 1000):
        table = f"{store}/alerts-{cap}"
        assert read_late_file_alerts(spark, table).count() == 0
        alert_late_files(spark, replace(landing, max_files_per_trigger=cap), landed, table, f"{scratch}/seen-{cap}")
        assert [(r.source_file, r.min_period, r.max_seen_period) for r in read_late_file_alerts(spark, table).collect()] == [("late.csv", "201901", "201903")]


def test_totals_survive_a_stop_during_a_write(spark, scratch, monkeypatch):
    landing, store, dims = build(spark, scratch)
    put(landing.market_root, "a.csv", MARKET_HEADER + "2019,Jan,1,10,3\n2019,Jan,4,10,1\n")
    keep_fact_current(spark, landing, store, f"{scratch}/progress", SETTINGS)
    put(landing.market_root, "b.csv", MARKET_HEADER + "2019,Jan,2,10,3\n")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(streaming, "write_fact", stop)
        with pytest.raises(Exception, match="stopped"):
            keep_fact_current(spark, landing, store, f"{scratch}/progress", SETTINGS)
    keep_fact_current(spark, landing, store, f"{scratch}/progress", SETTINGS)
    assert sorted((r.product_id, r.sales) for r in read_fact(spark, store).collect()) == [(1, 4.0), (3, 3.0)]


def test_malformed_numbers_stop_the_stream(spark, scratch):
    landing, store, dims = build(spark, scratch)
    put(landing.market_root, "a.csv", MARKET_HEADER + "2019,Jan,12x5,10,3\n")
    with pytest.raises(Exception):
        keep_monthly_totals(spark, landing, dims, f"{store}/totals", f"{scratch}/progress")
