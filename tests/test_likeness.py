"""Similar sales series against the correlations of all pairs."""

import os

import numpy as np
from salesmart.operators.likeness import similar_series
from salesmart.plans import queries
from salesmart.sources.schemas import FACT_SCHEMA


def all_pairs(fact, least=0.9):
    """Correlations of at least ``least`` by pairs of (region, product)."""
    wide = fact.pivot_table(index=["region_id", "product_id"], columns="month_id", values="sales").reindex(columns=range(1, 61))
    wide = wide[wide.notna().sum(axis=1) >= 24].fillna(0.0)
    changes = np.diff(wide.to_numpy(), axis=1)
    moving = changes.std(axis=1) > 1e-12 * np.abs(changes).max(axis=1)
    ids, likeness = wide.index[moving], np.corrcoef(changes[moving])
    return {(*ids[i], *ids[j]): likeness[i, j] for i, j in zip(*np.nonzero(np.triu(likeness >= least, 1)))}


def test_pairs_of_real_and_planted_series(spark, data_dir):
    fact = queries.sales_fact_backfill(spark, os.path.join(data_dir, "sf0.01"))
    # Planted: copies at another scale with some noise, and series that never change or always by the same step.
    noisy = fact.where("region_id % 3 = 0").selectExpr("region_id + 1000 region_id", "product_id", "sales * (1 + (xxhash64(region_id, product_id, month_id) % 100) / 700) * 50 sales",
                                                       "month_id", "ytd_sales", "mom_pct")
    flat = spark.createDataFrame([(5000, p, 3.0 + p * m, m, None, None) for p in (0, 1) for m in range(1, 61)], FACT_SCHEMA)
    fact = fact.unionByName(noisy).unionByName(flat)
    expected = all_pairs(fact.toPandas())
    got = {tuple(r)[:4]: r.likeness for r in similar_series(fact, 60).collect()}
    assert len(expected) > 100 and len(got) >= 0.97 * len(expected)
    near = {k for k in got if k not in expected}
    assert all(abs(got[k] - 0.9) < 1e-9 for k in near) and all(abs(got[k] - expected[k]) < 1e-9 for k in got if k not in near)
