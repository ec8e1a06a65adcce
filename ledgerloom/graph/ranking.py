"""Iterative PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerloom.graph.links import read_links
from ledgerloom.operators.skew import Salting
from ledgerloom.plans.lineage import cached, materialize

# Base rank of every page that receives contributions, and the damping factor applied to them.
BASE_RANK, DAMPING = 0.15, 0.85
_CHECKPOINT_INTERVAL = 5


def rank_pages(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Run PageRank on distinct links and return the ``rank`` of each remaining ``url``.

    Pages with outgoing links start at rank 1. A page that receives no contributions in an iteration
    is dropped from the ranks. The rank of dangling pages (no outgoing links) is not redistributed.

    Links are partitioned once, with high-degree pages salted across tasks. Each iteration then
    shuffles only the partially aggregated sums per target page.
    """
    if iterations < 0:
        raise ValueError("the number of iterations cannot be negative")
    links = materialize(links, "links")
    degrees = materialize(
        links.groupBy("source_url").agg(count("*").alias("degree")), "degrees"
    )
    salting = Salting.from_sizes(degrees, "source_url", "degree")
    ranks = degrees.select("source_url", lit(1.0).alias("rank"))
    new_rank = BASE_RANK + DAMPING * F.sum(col("rank") / col("degree"))

    with cached(
        salting.join(salting.scatter(links, by="target_url"), degrees)
    ) as outgoing:
        for iteration in range(1, iterations + 1):
            target_ranks = (
                salting.join(outgoing, ranks).groupBy("target_url").agg(new_rank)
            )
            ranks = target_ranks.toDF("source_url", "rank")
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                ranks = materialize(ranks, "ranks")
    return ranks.withColumnRenamed("source_url", "url")


def rank_link_file(spark: SparkSession, path: str, iterations: int = 10) -> DataFrame:
    """Run PageRank on the link file or table of lines at ``path``."""
    return rank_pages(read_links(spark, path), iterations)
