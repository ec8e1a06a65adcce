"""Reports on the hierarchy of a chart of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ledgerloom.functions.columns import sum_or_zero
from ledgerloom.functions.text import ordered_string_agg


def with_parents(chart: DataFrame) -> DataFrame:
    """Join each account to its parent, dropping top-level and orphaned accounts."""
    join_condition = expr("""
        parent.company_id = child.company_id AND parent.subject_code = child.subject_parent_code
    """)
    return (
        chart.alias("child")
        .join(chart.alias("parent"), join_condition)
        .selectExpr(
            "child.subject_id",
            "child.company_id",
            "child.subject_code",
            "child.subject_name",
            "parent.subject_id AS parent_id",
            "parent.subject_code AS parent_code",
            "parent.subject_name AS parent_name",
        )
    )


def aggregate_children_by_parent(chart: DataFrame) -> DataFrame:
    """Count each parent's child accounts, concatenate their names and sum their opening amounts."""
    return chart.groupBy("company_id", "subject_parent_code").agg(
        count("*").alias("children"),
        ordered_string_agg("subject_name", "", order_by="subject_id").alias("names"),
        sum_or_zero("initial_amount").cast("decimal(26,2)").alias("initial_total"),
    )
