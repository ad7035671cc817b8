"""Connected components of a link table, by repeated joins on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashflux.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round ties every node to its smallest known neighbour, lets it jump to
    that neighbour's own neighbour, and passes on the links that this did not
    settle.  Distances to the smallest node halve per round, so the number of
    rounds follows the logarithm of the longest chain.  All joined tables are read
    from files, so that adaptive execution can split the rows of a hub.  Links
    with a null end and links from a node to itself are ignored; nodes that have
    no other link do not appear.
    """
    v, r = F.greatest("a", "b").alias("v"), F.least("a", "b").alias("r")
    links = written(links.where("a != b").select(v, r).distinct(), "links")
    roots = None
    while True:
        least = written(links.groupBy("v").agg(F.min("r").alias("m")), "least")
        above = least.select(F.col("v").alias("m"), F.col("m").alias("next"))
        jumped = written(
            least.join(above, "m", "left").select("v", F.coalesce("next", "m").alias("r")), "jumped"
        )
        rest = written(
            links.join(jumped.select("v", F.col("r").alias("m")), "v")
            .where("r != m")
            .select(F.greatest("r", "m").alias("v"), F.least("r", "m").alias("r"))
            .distinct(),
            "rest",
        )
        if rest.isEmpty():
            roots = jumped
            break
        links = jumped.unionByName(rest)
    own = roots.select(F.col("r").alias("node")).distinct()
    return roots.select(F.col("v").alias("node"), F.col("r").alias("component")).unionByName(
        own.select("node", F.col("node").alias("component"))
    )
