"""Reports on person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerloom.functions.average import (
    exact_average,
    register_exact_average,
    subtotals,
)
from ledgerloom.sources.catalog import share_as_view


def build_labels_for_age_range(
    persons: DataFrame, min_age: int, max_age: int
) -> DataFrame:
    """Return a display label, next year's age and a field map for each person in the age range."""
    return persons.filter(col("age").between(min_age, max_age)).selectExpr(
        "line_no",
        "concat('Name: ', coalesce(name, 'null')) AS label",
        "age + 1 AS next_age",
        "map('name', name, 'age', CAST(age AS STRING)) AS fields",
    )


def summarize_ages_by_name(persons: DataFrame) -> DataFrame:
    """Return the person count and the minimum and maximum age for each name."""
    return persons.groupBy("name").agg(
        count("*").alias("persons"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def count_by_age_in_new_session(persons: DataFrame, view_name: str) -> DataFrame:
    """Register ``persons`` as a shared view and count by age using SQL in a new session."""
    shared_view = share_as_view(persons, view_name)
    new_session = persons.sparkSession.newSession()
    return new_session.sql(
        f"SELECT age, count(*) AS persons FROM {shared_view} GROUP BY age"
    )


def average_salary_by_state(persons: DataFrame) -> DataFrame:
    """Compute the average salary per state, calling the UDAF via both the DataFrame API and SQL."""
    spark = persons.sparkSession
    subtotals_df = subtotals(
        persons.select("address.state", "salary"), ["state"], "salary"
    )
    register_exact_average(spark)
    # Spark cannot mix Python and built-in aggregates in one step, so use the count as a grouping key.
    with_counts_df = subtotals_df.selectExpr(
        "*", "sum(value_count) OVER (PARTITION BY state) AS salaries"
    )
    return with_counts_df.groupBy("state", "salaries").agg(
        exact_average("subtotal", "value_count").alias("average_typed"),
        expr("exact_average(subtotal, value_count) AS average_sql"),
    )


def join_with_local_values(
    spark: SparkSession, table_name: str, local_df: DataFrame
) -> DataFrame:
    """Join a key-value catalog table with ``local_df`` in SQL and label each match."""
    query = """
        SELECT stored.record_key, stored_value, local_value,
               concat('Key: ', stored.record_key, ', Value: ', stored_value) AS label
        FROM IDENTIFIER(:table) stored
        JOIN {local} held ON held.record_key = stored.record_key
    """
    return spark.sql(query, {"table": table_name}, local=local_df)
