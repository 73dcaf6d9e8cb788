"""Monthly sales star schema on Spark.

Lands raw sales exports into a month-partitioned CSV lake, builds the product,
region and month dimensions, resolves and merges the in-house ERP feed with the
third-party market feed, and maintains a fact table of monthly sales with
year-to-date totals and month-over-month change per region and product.

Everything is expressed with DataFrame and Column operations so that Catalyst
plans it and the work scales with the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
