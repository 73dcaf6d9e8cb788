"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (columns ``a`` and ``b``), the ``root`` of its component.

    In each turn every node moves to its smallest neighbour, and links between
    nodes that meet vanish. Nodes should be numbered at random, as hashes are;
    the number of links then falls by a constant factor a turn. A root is some
    node of the component, the same for all its members. An empty graph gives no rows.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    roots = None
    while roots is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "steps")
        to = step.select(F.col("node").alias("at"), F.col("root").alias("next"))
        if roots is None:
            roots = step
        else:
            roots = stored(roots.join(to, F.col("root") == F.col("at"), "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
        moved = (links.join(to, F.col("a") == F.col("at")).select(F.col("next").alias("a"), "b")
                 .join(to, F.col("b") == F.col("at")).select("a", F.col("next").alias("b")))
        links = stored(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return roots
