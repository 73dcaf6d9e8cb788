"""Jobs that keep a stored warehouse right, and the reader of raw lines, on rows built here."""

import glob
import os

import pytest
from salesmart.functions.months import MONTH_ABBREVIATIONS as MONTHS
from salesmart.operators.restatement import restated_sales
from salesmart.plans import jobs
from salesmart.sources.lines import erp_lines, parse_erp_lines, store_lines, stored_lines
from salesmart.sources.schemas import PRODUCT_EXTRACT_SCHEMA, REGION_EXTRACT_SCHEMA
from salesmart.sources.warehouse import read_fact, read_table

ERP = ("year int, month_name string, country string, category string, flavor string, region string, flavor_code string, "
       "base_name string, sales double, source_file string, landed_at timestamp_ntz")
MARKET = "year int, month_name string, sales double, region_id long, product_id long, source_file string, landed_at timestamp_ntz"
PRODUCTS = [(1, "Regular", "Tea Mint", "Tea Mint", "Molino Dorado"), (2, "Regular", "Tea Lime", "Tea Lime", "Molino Dorado"), (3, "Light", "Other", "Other", "Else")]
REGIONS = [(10, "A", None), (11, "B", "North")]


def written(store):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store}/fact_sales/month_id=*/*.parquet")}


@pytest.fixture()
def warehouse(spark, scratch):
    import datetime

    at = lambda day: datetime.datetime(2020, 1, day)
    erp = [(year, MONTHS[m], country, "Regular", flavor, region, None, "Tea", 10.0 * year + m, f"erp/{year}", at(1))
           for year in (2018, 2019) for m in range(3) for flavor in ("Mint", "Lime") for country, region in (("A", None), ("B", "North"))]
    erp += [(*r[:9], "erp/2019_resend", at(2)) for r in erp if r[0] == 2019]
    erp += [(2022, "Jan", "A", "Regular", "Mint", None, None, "Tea", 7.0, "erp/2022", at(1)), (2018, "Jan", "C", "Regular", "Mint", None, None, "Tea", 1.0, "erp/c", at(1))]
    market = [(2018, "Feb", 5.0, 10, 3, "market/a.csv", at(1)), (2018, "Feb", 5.0, 10, 3, "market/b.csv", at(3)), (2018, "Mar", None, 11, 3, "market/c.csv", at(1))]
    erp, market = spark.createDataFrame(erp, ERP), spark.createDataFrame(market, MARKET)
    extracts = lambda products, regions: (spark.createDataFrame(products, PRODUCT_EXTRACT_SCHEMA), spark.createDataFrame(regions, REGION_EXTRACT_SCHEMA))
    return scratch, erp, market, extracts


def sales(spark, store):
    return {(r.region_id, r.product_id, r.month_id): (r.sales, r.ytd_sales, r.mom_pct) for r in read_fact(spark, store).collect()}


def test_restated_sales(spark, warehouse):
    _, erp, market, extracts = warehouse
    erp, market = erp.selectExpr("* except (landed_at)", "timestamp_ntz'2018-03-01 00:00:00' landed_at").limit(0), market.selectExpr(
        "* except (landed_at)", "case source_file when 'market/b.csv' then timestamp_ntz'2018-04-01 00:00:00' when 'market/a.csv' then timestamp_ntz'2018-03-31 23:59:59' "
        "else timestamp_ntz'2018-05-02 00:00:00' end landed_at")
    dims = jobs.dimensions(spark, *extracts(PRODUCTS, REGIONS))
    got = restated_sales(erp, market, dims.product, dims.region, dims.month).collect()
    assert sorted((r.month_id, r.published_sales, r.sales, r.late_rows, r.late_files, str(r.last_landed_at)) for r in got) == [
        (14, 5.0, 10.0, 1, 1, "2018-04-01 00:00:00"), (15, None, 0.0, 1, 1, "2018-05-02 00:00:00")]


def test_malformed_lines_are_kept_apart(spark, scratch):
    # Lines made up for the test, most of them broken.
    good = ['2019,Mar,A,Regular,Mint,,MINT,"Tea, ""green""",5.5', ",,,,,,,,", '2019,Mar,A,Regular,"",North,MINT,Tea,-1E3']
    bad = {"2019,Mar,A,Regular,Mint,,Tea,5": "fields", "2019,Mar,A,Regular,Mint,,MINT,Tea,5,6": "fields", "": "fields", "just text": "fields",
           "2019,Mar,A,Regular,Mint,,MINT,Tea,12x5": "number", "2019,Mar,A,Regular,Mint,,MINT,Tea,12d": "number", "20.5,Mar,A,Regular,Mint,,MINT,Tea,1": "number",
           "99999999999,Mar,A,Regular,Mint,,MINT,Tea,1": "number"}
    os.makedirs(f"{scratch}/in/2019")
    with open(f"{scratch}/in/2019/ERPsales_1.TXT", "w") as f:
        f.write("\n".join([*good, *bad]) + "\n")
    for stream in (False, True):
        store = f"{scratch}/{stream}"
        store_lines(parse_erp_lines(erp_lines(spark, f"{scratch}/in", stream=stream)), store, f"{store}-checkpoint")
        assert sorted((tuple(r) for r in stored_lines(spark, store, malformed=False).collect()), key=str) == sorted([
            (2019, "Mar", "A", "Regular", "Mint", None, "MINT", 'Tea, "green"', 5.5, "2019/ERPsales_1.TXT"), (None,) * 9 + ("2019/ERPsales_1.TXT",),
            (2019, "Mar", "A", "Regular", None, "North", "MINT", "Tea", -1000.0, "2019/ERPsales_1.TXT")], key=str)
        assert {r.line: r.reason for r in stored_lines(spark, store, malformed=True).collect()} == bad
