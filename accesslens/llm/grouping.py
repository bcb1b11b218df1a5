"""Groups of linked items, named after the smallest member id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.graph import connected_components


def named_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """(item, component_id) for every distinct item in ``members``.

    ``members`` has (item, id), many ids per item; ``links`` has (a, b) pairs
    of items. ``component_id`` is the smallest id of any item reachable by
    links. Ids are reduced to one per item before anything is joined, so a
    common item moves one row per task.
    """
    firsts = members.groupBy("item").agg(F.min("id").alias("first_id"))
    found = connected_components(links, "a", "b").withColumnRenamed("node", "item")
    labelled = firsts.join(found, "item", "left").withColumn("component", F.coalesce("component", "item"))
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return labelled.select("item", "component").join(names, "component").select("item", "component_id")
