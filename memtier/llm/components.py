"""Connected components of a graph given by its links."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memtier.llm.staging import stage


def _least_known(links: DataFrame) -> DataFrame:
    """For every node the least node among itself and its neighbours.

    ``settled`` is false where a node has several lesser neighbours, or one
    lesser and one greater; once all are settled, every link leads to the least
    node of its component.
    """
    ends = links.select(F.inline(F.expr("array(struct(a as node, b as end), struct(b as node, b as end))")))
    return ends.groupBy("node").agg(F.min("end").alias("least"), (F.min("end") == F.max("end")).alias("settled"))


def _outward(links: DataFrame, known: DataFrame) -> DataFrame:
    """Links the greater neighbours of each node to the least node that it knows."""
    return links.join(known.withColumnRenamed("node", "b"), "b").select("a", F.col("least").alias("b"))


def _inward(links: DataFrame, known: DataFrame) -> DataFrame:
    """Links each node and its lesser neighbours to the least node that it knows."""
    return links.join(known.withColumnRenamed("node", "a"), "a").select(
        F.inline(F.expr("array(struct(a, least as b), struct(b as a, least as b))"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    Takes links (a, b) of long ids; returns node and component, its least
    node. Alternates two steps until every link leads to the least node of its
    component: each node links its greater neighbours to the least one it
    knows, then its lesser ones and itself. Chains shorten by a constant factor
    a round, and what a node gathers is only a minimum, so a node with very
    many links does no harm.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    for step in cycle((_outward, _inward)):
        # every link leads from a greater to a lesser node
        links = stage(links.where("a <> b").distinct(), "links")
        known = stage(_least_known(links), "least")
        if not known.where("not settled").limit(1).count():
            return known.select("node", F.col("least").alias("component"))
        links = step(links, known)
