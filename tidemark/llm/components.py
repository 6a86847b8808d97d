"""Connected components of a link table, for links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import stored


def _hooked(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """One step towards stars: neighbours of a node are linked to its largest neighbour.

    The larger neighbours keep their place in one kind of step and the smaller
    ones in the other; alternating both ends with every node linked to the
    largest node of its component.
    """
    if all_neighbours:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    top = links.groupBy("a").agg(F.greatest(F.max("b"), F.col("a")).alias("top"))
    joined = links.join(top, "a")
    if all_neighbours:
        hooked = joined.where("b < a").select(F.col("b").alias("a"), F.col("top").alias("b"))
        own = top.where("top > a").select("a", F.col("top").alias("b"))
        return hooked.unionByName(own).distinct()
    hooked = joined.where("b < top").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return hooked.unionByName(top.select("a", F.col("top").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Per linked node: ``node`` and ``top``, the largest node that it is connected to.

    ``links`` has two columns ``a`` and ``b`` of one comparable type; links with
    a null end or with two equal ends say nothing and are ignored. Hubs are
    aggregated before the shuffle. Only two numbers a round reach the driver.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(_hooked(_hooked(links, True), False), "components")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("top")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("top")).distinct()
            )
        before = state
