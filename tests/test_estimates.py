"""Queries without an exact answer, checked against brute force or held-out data."""

import math

import pytest
from pyspark.sql import functions as F

from salesmart.operators import approx, forecast, matching
from salesmart.operators.dimensions import dim_product
from salesmart.plans import queries as q


def test_distinct_products_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r.region_id, r.month_id): r.n for r in q.attach_month_id(spark, root)
             .groupBy("region_id", "month_id").agg(F.countDistinct("product_id").alias("n")).collect()}
    est = {(r.region_id, r.month_id): r.products_est for r in q.approx_distinct_products(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fact = q.sales_fact_backfill(spark, root)
    by_month = {}
    for r in fact.select("month_id", "sales").collect():
        by_month.setdefault(r.month_id, []).append(r.sales)
    for r in approx.approx_sales_quantiles(fact).collect():
        values = sorted(by_month[r.month_id])
        n = len(values)
        assert r.rows == n
        for qv, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = min(max(math.floor((qv - 0.01) * n), 1), n)
            hi = min(max(math.ceil((qv + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1]


def test_heavy_hitters_against_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    kept = q.drop_unresolved(spark, root).where("kept")
    n = kept.count()
    exact = {r.product_id: r["count"] for r in kept.groupBy("product_id").count().collect()}
    got = {r.product_id: r.rows_est for r in approx.heavy_hitters(kept.repartition(7), "product_id").collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_heavy_hitters_with_tiny_summaries_stay_within_bound(spark):
    # Made-up skewed ids: a few hot ones over a long tail of rare ones.
    rows = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 5).otherwise(F.col("id") + 100).alias("item"))
    n = 60000
    got = {r.item: r.rows_est for r in approx.heavy_hitters(rows.repartition(6), "item", counters=1000).collect()}
    assert set(got) == {0, 1, 2, 3, 4}
    assert all(abs(got[i] - 4000) <= n / 250 for i in got)


def test_sampled_totals_cover_every_month_and_stay_close(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {r.month_id: r.sales for r in q.sales_conservation_check(spark, root)
             .select("month_id", (F.col("input_sales") - F.col("rejected_sales")).alias("sales")).collect()}
    rows = q.sampled_sales_estimate(spark, root, seed=7).collect()
    est = {r.month_id: r.sales_est for r in rows}
    assert est.keys() == exact.keys()
    # Months here hold ~13k rows each, below the size the 10% bound is stated
    # for; over all months together (~780k rows) it applies.
    assert abs(sum(est.values()) - sum(exact.values())) <= 0.10 * abs(sum(exact.values()))
    n = q.drop_unresolved(spark, root).where("kept").join(
        q.attach_month_id(spark, root).select("year", "month_name").distinct(), ["year", "month_name"]).count()
    sampled = sum(r.sampled_rows for r in rows)
    assert abs(sampled - 0.01 * n) <= 5 * math.sqrt(0.01 * n)


def test_forecast_beats_last_value_on_held_out_month(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    fact = q.sales_fact_backfill(spark, root)
    held_out = 60
    history = fact.where(F.col("month_id") < held_out)
    truth = {(r.region_id, r.product_id): r.sales for r in fact.where(F.col("month_id") == held_out).collect()}
    last = {(r.region_id, r.product_id): r.sales for r in history.where(F.col("month_id") == held_out - 1).collect()}
    preds = {(r.region_id, r.product_id): r.forecast_sales for r in forecast.forecast_next_month(history)
             .where(F.col("month_id") == held_out).collect()}
    keys = [k for k in truth if k in preds and k in last]
    assert len(keys) > 100
    err = sum(abs(preds[k] - truth[k]) for k in keys)
    naive = sum(abs(last[k] - truth[k]) for k in keys)
    assert err < naive


def test_anomaly_flags_find_a_planted_spike(spark):
    # Made-up series: steady sales with one spike.
    rows = [(1, 1, m, 100.0 + (m % 3)) for m in range(1, 25)] + [(1, 1, 25, 1000.0)]
    fact = spark.createDataFrame(rows, "region_id long, product_id long, month_id long, sales double")
    flagged = [r.month_id for r in forecast.anomaly_flags(fact).where("is_anomaly").collect()]
    assert flagged == [25]


def test_unresolved_names_suggest_their_variant(spark):
    extract = spark.createDataFrame([(1, "Regular", "Pan Dulce Fresa", "Pan Dulce Fresa", "Own"),
                                     (2, "Regular", "Pan Salado Fresa", "Pan Salado Fresa", "Own")],
                                    "product_id long, category string, product string, brand string, "
                                    "producer string")
    erp = spark.createDataFrame([("fresa", "Pan Dulce "), ("Fresa", "Pan  dulce"), ("Fresa", "Pan Dulse"),
                                 ("Fresa", "Pan Dulce"), ("Mango", "Pan Dulce")],
                                "flavor string, base_name string")
    got = sorted((r.erp_flavor, r.erp_base_name, r.product_id, r.rule)
                 for r in matching.match_unresolved_products(erp, dim_product(extract, "Own")).collect())
    assert got == [("Fresa", "Pan  dulce", 1, "normalised"), ("Fresa", "Pan Dulse", 1, "edit_distance"),
                   ("fresa", "Pan Dulce ", 1, "normalised")]


def test_anomaly_scores_match_pandas(spark, data_dir):
    import pandas as pd
    fact = q.sales_fact_backfill(spark, f"{data_dir}/sf0.01")
    got = forecast.anomaly_flags(fact).toPandas().set_index(["region_id", "product_id", "month_id"])
    pdf = fact.toPandas()
    groups = pdf.groupby(["region_id", "product_id"])["sales"]
    pdf["baseline"] = groups.transform("median")
    pdf["mad"] = (pdf["sales"] - pdf["baseline"]).abs().groupby([pdf.region_id, pdf.product_id]).transform("median")
    pdf["n"] = groups.transform("size")
    spread = pdf["mad"] * 1.4826
    dev = pdf["sales"] - pdf["baseline"]
    score = (dev / spread).where(spread > 0, dev.map(lambda d: 0.0 if d == 0 else math.copysign(math.inf, d)))
    expected = pd.Series(((score.abs() > 3.5) & (pdf["n"] >= 6)).values,
                         index=pd.MultiIndex.from_frame(pdf[["region_id", "product_id", "month_id"]]))
    assert (got["is_anomaly"].sort_index() == expected.sort_index()).all()
    assert got["baseline"].sort_index().values == pytest.approx(
        pd.Series(pdf["baseline"].values, index=expected.index).sort_index().values)


def test_every_case_or_spacing_variant_gets_a_suggestion(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    dims = q._dims(spark, root)
    suggestions = q.match_unresolved_products(spark, root).collect()
    suggested = {(r.erp_flavor, r.erp_base_name) for r in suggestions}

    def norm(text):
        return None if text is None else " ".join(text.split()).lower()

    dim_keys = {(norm(r.flavor).replace("-", ""), norm(r.base_name)) for r in dims.product.collect()
                if r.flavor is not None and r.base_name is not None}
    exact = {(r.flavor, r.base_name) for r in dims.product.collect()}
    erp = {(r.flavor or None, r.base_name or None) for r in q._erp(spark, root).select("flavor", "base_name")
           .distinct().collect()}
    variants = {k for k in erp if k not in exact and k[0] and k[1]
                and (norm(k[0]).replace("-", ""), norm(k[1])) in dim_keys}
    assert variants and variants <= suggested
    assert all(r.distance <= 2 for r in suggestions)
