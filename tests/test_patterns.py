"""Levels of sales series against trying every division, and period summaries against exact figures."""

import math
import os
import random

import numpy as np
from salesmart.operators.patterns import level_cuts, level_shifts
from salesmart.operators.summaries import every_period, store_summaries
from salesmart.plans import queries
from salesmart.sources.schemas import FACT_SCHEMA
from salesmart.sources.warehouse import write_fact


def divisions(n, least, start=0):
    yield ()
    for cut in range(start + least, n - least + 1):
        for rest in divisions(n, least, cut):
            yield (cut, *rest)


def best_division(sales, least=6):
    n, v = len(sales), np.var(sales)
    cost = lambda cuts: sum(((sales[a:b] - sales[a:b].mean()) ** 2).sum() for a, b in zip((0, *cuts), (*cuts, n))) + 2 * math.log(n) * v * len(cuts)
    return min(((round(cost(c) / v, 8), len(c), c) for c in divisions(n, least)), default=(0, 0, ()))[2] if n and v else ()


def test_cuts_equal_the_best_of_all_divisions():
    rng = random.Random(4)
    for _ in range(60):
        levels = [rng.choice([0, 50, 90]) for _ in range(5)]
        sales = np.array([rng.gauss(levels[i // 7], rng.choice([0.1, 20])) for i in range(rng.randrange(32))])
        assert level_cuts(sales) == best_division(sales) == level_cuts(sales * 1e6) == level_cuts(sales * 1e-7)
    assert level_cuts(np.full(40, 0.1)) == () and level_cuts(np.array([1.0, 2.0] * 15)) == best_division(np.array([1.0, 2.0] * 15))


def test_planted_shifts(spark):
    rows = [(r, p, (100.0 if p == 1 and m > 20 else 10.0) * r + m % 2, m, None, None) for r in (1, 2) for p in (1, 2) for m in range(1, 50) if m != 21]
    rows += [(3, 1, 5.0, m, None, None) for m in range(1, 5)]
    got = sorted(tuple(r)[:3] for r in level_shifts(spark.createDataFrame(rows, FACT_SCHEMA)).collect())
    assert got == [(1, 1, 22), (2, 1, 22)]


def test_summaries_answer_every_period(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    fact = queries.sales_fact_backfill(spark, root).select("month_id", "product_id", "sales").toPandas()
    rows = queries.stored_sales_sketches(spark, root).collect()
    assert len(rows) == 60 * 61 // 2
    for r in rows:
        own = fact[fact["month_id"].between(r.first_month_id, r.last_month_id)]
        sales, n = np.sort(own["sales"].to_numpy()), len(own)
        assert r.rows == n and abs(r.products_est / own["product_id"].nunique() - 1) < 0.05
        for q in (0.25, 0.5, 0.75):
            low, high = max(1, math.floor((q - 0.02) * n)), min(n, math.ceil((q + 0.02) * n))
            assert sales[low - 1] <= r[f"q{int(q * 100)}"] <= sales[high - 1]


def test_only_changed_summaries_are_renewed(spark, scratch):
    fact = lambda months, amount: spark.createDataFrame([(1, p, amount, m, None, None) for m in months for p in range(3)], FACT_SCHEMA)
    write_fact(fact([1, 2, 4], 5.0), scratch)
    store_summaries(spark, scratch)
    write_fact(fact([2, 4], 9.0), scratch)
    got = {(r.first_month_id, r.last_month_id): (r.rows, r.q50) for r in every_period(store_summaries(spark, scratch, [2]), 4).collect()}
    assert got == {(1, 1): (3, 5.0), (1, 2): (6, 5.0), (1, 3): (6, 5.0), (1, 4): (9, 5.0), (2, 2): (3, 9.0), (2, 3): (3, 9.0), (2, 4): (6, 5.0), (3, 4): (3, 5.0), (4, 4): (3, 5.0)}
