"""Graph job entry points that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.graph.links import read_links
from ledgerloom.graph.ranking import rank_link_file
from ledgerloom.graph.reachability import reachable_pairs
from ledgerloom.sources.tables import table_path


def page_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ten iterations of PageRank on the page links."""
    return rank_link_file(spark, table_path(sf_dir, "page_links"))


def transitive_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all page pairs where the target is reachable from the source."""
    return reachable_pairs(read_links(spark, table_path(sf_dir, "page_links")))
