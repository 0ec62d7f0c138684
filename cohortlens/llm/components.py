"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import tables


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each (node, near) with the least value that the node is paired with, or the node."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Least node that each linked node reaches, as (node, root).

    Alternates two steps that hang nodes on their least neighbour until every
    component is a star; the number of passes grows with the logarithm of the
    longest path. Each pass is a table in the shared ``folder``.
    """
    stars = tables.stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).filter("node != near").distinct(), folder, "pass-0"
    )
    state, n = None, 0
    while True:
        both = stars.union(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = _to_least(both).filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        hung = _to_least(larger)
        smaller = hung.select(F.col("near").alias("node"), F.col("least").alias("near")).union(hung.select("node", F.col("least").alias("near")))
        n += 1
        stars = tables.stored(smaller.filter("node != near").distinct(), folder, f"pass-{n}")
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, near))"), F.expr("sum(cast(hash(near, node) as long))")).first()
        if now == state:
            return stars.select("node", F.col("near").alias("root"))
        state = now
