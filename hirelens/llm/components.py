"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two columns of longs. Each pass points every node at the smallest
    neighbour it has seen, first across larger and then across smaller neighbours, until
    all links of a component meet in its smallest node. Passes grow with the logarithm
    of the component's size, and no pass gathers the neighbours of a node in one place.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    links = stored(links, "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("to"))
        # Larger neighbours of a node move to its smallest neighbour ...
        large = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("to").alias("low"))
        large = large.where("node > low").distinct()
        # ... then so do the node itself and its smaller neighbours.
        lowest = large.groupBy("node").agg(F.min("low").alias("to"))
        small = large.join(lowest, "node")
        small = small.select(F.col("low").alias("node"), F.col("to").alias("low")).unionByName(lowest.withColumnRenamed("to", "low"))
        links = stored(small.where("node > low").distinct(), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    inside = links.select("node", F.col("low").alias("component"))
    return inside.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
