"""Physical plans of the flagship: broadcast lookups, no Python, pruned scans."""

import re

from salesmart.plans import jobs
from salesmart.sources import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_with_broadcast_lookups(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    dims = jobs.dimensions(spark, tables.product_extract(spark, root), tables.region_extract(spark, root))
    fact = jobs.sales_fact(tables.erp_feed(spark, root, False), tables.market_feed(spark, root, False), dims)
    plan = plan_text(fact)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The feed scans read only the columns the fact needs.
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_products_limit_each_group_before_the_shuffle(spark, data_dir):
    from salesmart.operators import reports
    from salesmart.plans import queries
    _, fact = queries.stored_backfill(spark, f"{data_dir}/sf0.001")
    plan = plan_text(reports.top_products(fact))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_duplicate_report_shuffles_fingerprints_only(spark, data_dir):
    from salesmart.operators import quality
    root = f"{data_dir}/sf0.001"
    plan = plan_text(quality.duplicate_rows_report({"erp": tables.erp_feed(spark, root, False)}))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("_ha" in line and "_hb" in line and "country" not in line for line in exchanges)


def test_fact_month_read_touches_one_partition(spark, data_dir):
    from salesmart.plans import queries
    plan = plan_text(queries.scan_fact_month(spark, f"{data_dir}/sf0.001"))
    assert "PartitionFilters: [isnotnull(month_id" in plan and "(month_id#" in plan and "= 26)" in plan


def test_erp_rows_are_summed_before_the_lookups(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    dims = jobs.dimensions(spark, tables.product_extract(spark, root), tables.region_extract(spark, root))
    plan = plan_text(jobs.monthly_sales(tables.erp_feed(spark, root, False), tables.market_feed(spark, root, False), dims))
    # Plans print from the result down to the scans; the product lookup is the deepest join.
    below = plan[plan.rindex("BroadcastHashJoin"):]
    assert "HashAggregate(keys=[year" in below and "flavor" in below.split("HashAggregate(keys=")[1].split("]")[0]


def test_a_month_range_reads_only_its_years(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    dims = jobs.dimensions(spark, tables.product_extract(spark, root), tables.region_extract(spark, root))
    plan = plan_text(jobs.sales_fact(tables.erp_feed(spark, root, False), tables.market_feed(spark, root, False), dims, 13, 20))
    assert plan.count("GreaterThanOrEqual(year,2018), LessThanOrEqual(year,2018)") == 2


def test_period_counts_read_each_feed_once(spark, data_dir):
    from salesmart.plans import queries
    for query in (queries.period_grid, queries.value_frequencies):
        assert plan_text(query(spark, f"{data_dir}/sf0.001")).count("FileScan parquet") == 2


def test_repeats_are_counted_in_partitions_that_follow_the_rows(spark, monkeypatch):
    from salesmart.operators import quality
    monkeypatch.setattr(quality, "ROWS_PER_PARTITION", 10)
    rows = spark.range(45).selectExpr("id % 40 AS product_id", "1.0D AS sales", "'a' AS source_file")
    report = quality.duplicate_rows_report({"market": rows})
    assert re.search(r"hashpartitioning\(_ha#\d+L, _hb#\d+L, 5\)", plan_text(report))
    assert report.first().asDict() == {"feed": "market", "rows": 45, "distinct_rows": 40, "repeated_rows": 5, "repeated_sales": 5.0}
