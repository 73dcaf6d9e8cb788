"""The CSV lake, the warehouse writes and the monthly load, on files built here."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs
from salesmart.sources.lake import read_csv_tree, read_lake, relative_path, write_by_period
from salesmart.sources.schemas import ERP_EXPORT_SCHEMA, FACT_SCHEMA, MARKET_EXPORT_SCHEMA
from salesmart.sources.warehouse import read_fact, read_fact_month, write_fact

HEADER = "year,month_name,sales,region_id,product_id\n"


def put(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_tree_scan_and_period_suffix(spark, scratch):
    put(scratch, "202001/a.csv", HEADER + "2020,Jan,1,1,1\n")
    put(scratch, "202001/B.CSV", HEADER + "2020,Jan,2,1,1\n")
    put(scratch, "d/x202001/c.csv", HEADER + "2020,Jan,3,1,1\n")
    put(scratch, "202001/sub/c.csv", HEADER + "2020,Jan,4,1,1\n")
    put(scratch, "202001/x.txt", HEADER + "2020,Jan,5,1,1\n")
    put(scratch, "202002/a.csv", HEADER + "2020,Feb,6,1,1\n")
    put(scratch, "202002/_committed_1", "marker\n")
    everything = read_csv_tree(spark, scratch, MARKET_EXPORT_SCHEMA)
    assert sorted(r.sales for r in everything.collect()) == [1, 2, 3, 4, 6]
    january = read_csv_tree(spark, scratch, MARKET_EXPORT_SCHEMA, period="202001")
    assert sorted((r.sales, r.source_file) for r in january.collect()) == [
        (1.0, "202001/a.csv"), (2.0, "202001/B.CSV"), (3.0, "d/x202001/c.csv")]


def test_header_must_match_schema(spark, scratch):
    put(scratch, "a.csv", "month_name,year,sales,region_id,product_id\nJan,2020,1,1,1\n")
    with pytest.raises(Exception):
        read_csv_tree(spark, scratch, MARKET_EXPORT_SCHEMA).collect()


def test_prefix_scan_any_extension_and_empty_fields(spark, scratch):
    put(scratch, "2019/ERPSALES_201901.TXT", "2019,Jan,A,Regular,Mint,,MINT,Tea,5\n")
    put(scratch, "2019/erpsales_201902.csv", "2019,Feb,A,Regular,Mint,North,MINT,Tea,6\n")
    put(scratch, "2019/notes_1.txt", "not,a,data,line\n")
    put(scratch, "2019/_committed_1", "x\n")
    rows = read_csv_tree(spark, scratch, ERP_EXPORT_SCHEMA, header=False, prefix="erpsales").collect()
    assert sorted((r.sales, r.region) for r in rows) == [(5.0, None), (6.0, "North")]


def test_null_tokens(spark, scratch):
    put(scratch, "a.csv", HEADER + "2020,NA,1,1,1\n2020,NULL,2,1,1\n")
    rows = read_csv_tree(spark, scratch, MARKET_EXPORT_SCHEMA, null_tokens=("NA", "NULL")).collect()
    assert [r.month_name for r in rows] == [None, None]


def test_write_by_period_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(
        [(2019, "Dec", "A", "Regular", "Mint ", None, "MINT", 'Tea, "the" best', 1.5, "201912"),
         (2020, "jan", "A", "Regular", "Mint", "N", "MINT", "Tea", 2.5, "202001")],
        ERP_EXPORT_SCHEMA.simpleString()[7:-1] + ",period string")
    write_by_period(df, scratch)
    assert sorted(n for n in os.listdir(scratch) if not n.startswith(("_", "."))) == [
        "period=201912", "period=202001"]
    back = read_lake(spark, scratch, ERP_EXPORT_SCHEMA).orderBy("year").collect()
    assert back[0].flavor == "Mint " and back[0].base_name == 'Tea, "the" best'
    # Only the periods present are replaced.
    write_by_period(df.where(F.col("period") == "202001").withColumn("sales", F.lit(9.0)), scratch)
    assert sorted((r.period, r.sales) for r in read_lake(spark, scratch, ERP_EXPORT_SCHEMA).collect()) == [
        ("201912", 1.5), ("202001", 9.0)]


def test_landed_months_take_little_disk_and_load_beside_plain_files(spark, scratch):
    lines = spark.range(5000).selectExpr("2019 AS year", "'Jan' AS month_name", "CAST(id % 90 AS double) AS sales", "10L AS region_id", "id % 7 AS product_id", "'201901' AS period")
    write_by_period(lines, f"{scratch}/market")
    folder = f"{scratch}/market/period=201901"
    assert sum(os.path.getsize(f"{folder}/{n}") for n in os.listdir(folder)) < 5000 * len("2019,Jan,1.0,10,1\n") / 4
    put(folder, "late.CSV", HEADER + "2019,Jan,1000000,10,3\n")
    month = jobs._read_period_folder(spark, f"{scratch}/market", MARKET_EXPORT_SCHEMA, "201901")
    want = lines.agg(F.sum("sales")).first()[0] + 1000000
    assert month.agg(F.count("*"), F.sum("sales")).first() == (5001, want)
    assert read_lake(spark, f"{scratch}/market", MARKET_EXPORT_SCHEMA).agg(F.sum("sales")).first()[0] == want


def fact_rows(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_fact_writes_replace_months_and_clear_empty_ones(spark, scratch):
    write_fact(fact_rows(spark, [(1, 1, 1.0, 1, 1.0, None), (1, 2, 2.0, 1, 2.0, None),
                                 (1, 1, 3.0, 2, 4.0, 200.0)]), scratch)
    write_fact(fact_rows(spark, [(1, 1, 5.0, 1, 5.0, None)]), scratch, clear_months=[1, 2])
    got = sorted((r.product_id, r.month_id, r.sales) for r in read_fact(spark, scratch).collect())
    assert got == [(1, 1, 5.0)]
    again = fact_rows(spark, [(1, 1, 5.0, 1, 5.0, None)])
    write_fact(again, scratch, clear_months=[1])
    assert read_fact(spark, scratch).count() == 1
    write_fact(again, scratch, mode="append")
    assert read_fact(spark, scratch).count() == 2


def test_fact_month_read_prunes_partitions(spark, scratch):
    write_fact(fact_rows(spark, [(1, 1, 1.0, 1, 1.0, None), (1, 1, 2.0, 2, 3.0, 100.0)]), scratch)
    df = read_fact_month(spark, scratch, 2)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_id" in plan and "= 2)" in plan
    assert [r.sales for r in df.collect()] == [2.0]


def test_missing_fact_table_reads_empty(spark, scratch):
    assert read_fact(spark, os.path.join(scratch, "none")).count() == 0


def test_monthly_load_needs_input_and_equals_backfill(spark, scratch):
    lake, store = os.path.join(scratch, "lake"), os.path.join(scratch, "store")
    erp_rows = [(2019, "Jan", "A", "Regular", "Mint", None, "MINT", "Tea", 10.0),
                (2019, "Feb", "A", "Regular", "Mint", None, "MINT", "Tea", 15.0),
                (2019, "Feb", "A", "Regular", "Lime", None, "LIME", "Tea", 1.0),
                (2019, "Mar", "A", "Regular", "Mint", None, "MINT", "Tea", 12.0)]
    erp = spark.createDataFrame(erp_rows, ERP_EXPORT_SCHEMA)
    market = spark.createDataFrame([(2019, "Feb", 4.0, 10, 3), (2019, "Mar", 0.0, 10, 3)],
                                   MARKET_EXPORT_SCHEMA)
    write_by_period(erp.withColumn("period", F.concat(F.col("year"), F.lit("0"),
                                                      F.when(F.col("month_name") == "Jan", "1")
                                                      .when(F.col("month_name") == "Feb", "2")
                                                      .otherwise("3"))), f"{lake}/erp")
    write_by_period(market.withColumn("period", F.when(F.col("month_name") == "Feb", "201902")
                                      .otherwise("201903")), f"{lake}/market")
    product = spark.createDataFrame([(1, "Regular", "Tea Mint", "Tea Mint", "Own"),
                                     (3, "Regular", "Cola", "Cola", "Other")],
                                    "product_id long, category string, product string, brand string, "
                                    "producer string")
    region = spark.createDataFrame([(10, "A", None)], "region_id long, country string, region string")
    from salesmart.plans.settings import Settings
    settings = Settings(in_house="Own")
    dims = jobs.build_dimensions(spark, product, region, store, settings)
    with pytest.raises(jobs.NoInputFiles):
        jobs.load_month(spark, "201906", lake, store, settings)
    loaded = jobs.load_months(spark, ["201902", "201903", "201904"], lake, store, settings)
    backfilled = jobs.sales_fact(erp, market, dims)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, backfilled.collect()))
    # A rerun of a month changes nothing; with quarantine it records the month's rejects once.
    jobs.load_month(spark, "201903", lake, store, settings, quarantine=True)
    jobs.load_month(spark, "201903", lake, store, settings, quarantine=True)
    assert sorted(map(tuple, read_fact(spark, store).collect())) == sorted(map(tuple, backfilled.collect()))
    rejects = spark.read.parquet(os.path.join(store, jobs.MONTHLY_QUARANTINE)).collect()
    assert [(str(r.period), r.flavor, r.reason) for r in rejects] == [("201902", "Lime", "no_product")]
    assert rejects[0].source_file.startswith("part-")
    inf_row = [r for r in read_fact(spark, store).collect() if r.product_id == 3 and r.month_id == 27][0]
    assert inf_row.mom_pct == -100.0


def test_load_range_retries_a_failed_month_once(spark, monkeypatch):
    calls = []

    def flaky(spark_, period, lake, store, settings):
        calls.append(period)
        if calls.count(period) == 1 and period == "201903":
            raise RuntimeError("lost executor")   # made up for the test
        return None

    monkeypatch.setattr(jobs, "load_month", flaky)
    monkeypatch.setattr(jobs, "read_fact", lambda spark_, store: "fact")
    assert jobs.load_months(spark, ["201902", "201903", "201904"], "lake", "store") == "fact"
    assert calls == ["201902", "201903", "201903", "201904"]


def test_command_line_backfill_and_query(spark, data_dir, scratch):
    from salesmart.__main__ import main
    root = f"{data_dir}/sf0.001"
    assert main(["backfill", "--tables", root, "--store", f"{scratch}/store", "--quarantine"]) == 0
    assert read_fact(spark, f"{scratch}/store").count() > 0
    assert spark.read.parquet(f"{scratch}/store/erp_rejects").count() > 0
    assert main(["query", "period_grid", "--tables", root, "--out", f"{scratch}/grid"]) == 0
    assert spark.read.parquet(f"{scratch}/grid").count() > 0
    assert main(["query", "no_such_query", "--tables", root, "--out", f"{scratch}/x"]) == 2
    assert main(["query", "pct_change", "--tables", root, "--out", f"{scratch}/x"]) == 2   # a column function


def test_command_line_from_csv_files_to_a_report(spark, scratch):
    from salesmart.__main__ import main
    put(scratch, "products/part-0.csv", "1,Regular,Bread Seed,Bread Seed,Molino Dorado\n2,Light,Chips,Crisp,Other\n")
    put(scratch, "regions/part-0.csv", "7,Chile,Norte\n8,Chile,\n")
    put(scratch, "raw/erp/ErpSales_201901.csv", "2019,Jan,Chile,Regular,Seed,Norte,SEED,Bread,10\n")
    put(scratch, "raw/market/201901/a.csv", HEADER + "2019,Jan,5,8,2\n")
    store, lake = f"{scratch}/store", f"{scratch}/lake"
    assert main(["dimensions", "--products", f"{scratch}/products", "--regions", f"{scratch}/regions", "--store", store]) == 0
    for feed in ("erp", "market"):
        assert main(["land", "--source", f"{scratch}/raw/{feed}", "--lake", lake, "--feed", feed]) == 0
    assert main(["load", "--lake", lake, "--store", store, "--run-period", "201902"]) == 0
    assert main(["query", "regional_monthly_totals", "--store", store, "--out", f"{scratch}/report"]) == 0
    report = spark.read.parquet(f"{scratch}/report")
    assert sorted((r.region_id, r.sales) for r in report.collect()) == [(7, 10.0), (8, 5.0)]
    assert main(["query", "period_grid", "--store", store, "--out", f"{scratch}/x"]) == 2   # needs the feeds


def test_landing_fails_on_an_unknown_month_and_drops_null_months(spark, scratch):
    source, lake = os.path.join(scratch, "raw"), os.path.join(scratch, "lake")
    put(source, "2019/erpsales_201901.csv", "2019,jan,A,Regular,Mint,,MINT,Tea,5\n,Jan,A,Regular,Mint,,MINT,Tea,6\n")
    put(source, "2019/ERPSALES_201902.txt", "2019,FEB,A,Regular,Mint,N,MINT,Tea,7\n2019,,A,Regular,Mint,N,MINT,Tea,8\n")
    landed = jobs.land_feed(spark, source, lake, ERP_EXPORT_SCHEMA, header=False, prefix="erpsales")
    assert sorted((r.period, r.month_name, r.sales) for r in landed.collect()) == [
        ("201901", "jan", 5.0), ("201902", "FEB", 7.0)]
    put(source, "2019/erpsales_201903.csv", "2019,Ene,A,Regular,Mint,,MINT,Tea,9\n")
    with pytest.raises(Exception):
        jobs.land_feed(spark, source, os.path.join(scratch, "lake2"), ERP_EXPORT_SCHEMA, header=False,
                       prefix="erpsales")


def test_monthly_load_reads_only_its_period_folder(spark, scratch):
    df = spark.createDataFrame([(2019, "Jan", 1.0, 10, 3, "201901"), (2019, "Feb", 2.0, 10, 3, "201902")],
                               "year int, month_name string, sales double, region_id long, product_id long, "
                               "period string")
    write_by_period(df, os.path.join(scratch, "market"))
    month = jobs._read_period_folder(spark, os.path.join(scratch, "market"), MARKET_EXPORT_SCHEMA, "201902")
    files = month.inputFiles()
    assert files and all("/period=201902/" in f for f in files)
    assert [r.sales for r in month.collect()] == [2.0]
    assert jobs._read_period_folder(spark, os.path.join(scratch, "market"), MARKET_EXPORT_SCHEMA, "201905") is None


def test_source_files_are_relative_on_any_store(spark):
    cases = [("hdfs://nn:8020/inbound/erp/2019/a.csv", "/inbound/erp", "2019/a.csv"),
             ("hdfs://nn:8020/inbound/erp/a.csv", "hdfs://nn:8020/inbound/erp/", "a.csv"),
             ("file:///data/new%20files/a+b%20%C3%B1.csv", "/data/new files", "a+b ñ.csv"),
             ("file:/data/in/x.csv", "file:///data/in", "x.csv"), ("file:///home/me/in/x/y.csv", "in", "x/y.csv")]
    for address, root, want in cases:
        assert spark.range(1).select(relative_path(F.lit(address), root)).first()[0] == want
    with pytest.raises(Exception, match="does not lie under"):
        spark.range(1).select(relative_path(F.lit("file:///other/a.csv"), "/data")).collect()


def test_missing_value_texts_in_number_columns(spark, scratch):
    put(scratch, "a.csv", HEADER + "2020,Jan,NA,1,NULL\n2020,Jan,2.5,,3\n")
    rows = read_csv_tree(spark, scratch, MARKET_EXPORT_SCHEMA, null_tokens=("NA", "NULL"), with_source_file=False)
    assert rows.schema == MARKET_EXPORT_SCHEMA
    assert sorted(map(tuple, rows.collect()), key=str) == [(2020, "Jan", 2.5, None, 3), (2020, "Jan", None, 1, None)]
    put(scratch, "b.csv", HEADER + "2020,Jan,12x5,1,1\n")
    with pytest.raises(Exception):
        read_csv_tree(spark, scratch, MARKET_EXPORT_SCHEMA, null_tokens=("NA",)).collect()


def test_monthly_load_reads_only_files_of_the_month_folder(spark, scratch):
    from salesmart.plans.settings import Settings
    lake, store, settings = f"{scratch}/lake", f"{scratch}/it's a store", Settings(in_house="Own")
    product = spark.createDataFrame([(3, "Regular", "Cola", "Cola", "Other")], "product_id long, category string, product string, brand string, producer string")
    jobs.build_dimensions(spark, product, spark.createDataFrame([(10, "A", None)], "region_id long, country string, region string"), store, settings)
    put(lake, "market/201901/a.csv", HEADER + "2019,Jan,5,10,3\n")
    put(lake, "market/201901/sub/b.csv", HEADER + "2019,Jan,7,10,3\n")
    assert [r.sales for r in jobs.load_month(spark, "201902", lake, store, settings).collect()] == [5.0]
    os.remove(f"{lake}/market/201901/a.csv")
    with pytest.raises(jobs.NoInputFiles):
        jobs.load_month(spark, "201902", lake, store, settings)
    assert read_fact(spark, store).count() == 1
    put(lake, "market/201901/c.csv", HEADER + "2018,Dec,5,10,3\n")
    assert jobs.load_month(spark, "201902", lake, store, settings).count() == 0
