"""Transitive closure of a link graph."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ledgerloom.plans.lineage import materialize

log = logging.getLogger(__name__)

_PAIR_COLUMNS = ["source_url", "target_url"]


def reachable_pairs(links: DataFrame) -> DataFrame:
    """Return all page pairs connected by a path of one or more of the distinct ``links``.

    Uses path doubling. All pairs within ``max_hops`` are known, with their shortest distance. Any
    longer shortest path passes through a page at exactly ``max_hops``, so joining only that
    frontier to the known pairs doubles the distance covered. A graph of diameter d takes about
    log2(d) iterations, and each iteration materializes only the new pairs.
    """
    pairs = delta = materialize(
        links.select(*_PAIR_COLUMNS, lit(1).alias("hops")), "closure"
    )
    max_hops, n_pairs = 1, 0
    while True:
        n_added, n_frontier = delta.agg(
            count("*"), count_if(col("hops") == max_hops)
        ).first()
        n_pairs += n_added
        log.info("%d pairs within %d links", n_pairs, max_hops)
        if not n_frontier:
            return pairs.select(*_PAIR_COLUMNS)
        frontier = delta.filter(col("hops") == max_hops).selectExpr(
            "source_url", "target_url AS via"
        )
        suffixes = pairs.selectExpr(
            "source_url AS via", "target_url", f"hops + {max_hops} AS hops"
        )
        candidates = (
            frontier.join(suffixes, "via")
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.min("hops").alias("hops"))
        )
        delta = materialize(
            candidates.join(pairs, _PAIR_COLUMNS, "left_anti"), "closure"
        )
        pairs = pairs.unionByName(delta)
        max_hops = max_hops * 2
