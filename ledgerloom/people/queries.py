"""Jobs and reports on person records that run against a directory of tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.people import records, reports
from ledgerloom.plans.lineage import materialize, create_scratch_folder
from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.catalog import save_bucketed
from ledgerloom.sources.parquet import write_partitioned
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.topics import FolderTopic

NAME_BUCKETS = 42
BUCKETED_LAYOUTS = {
    "sorted": {"sort_by": "age"},
    "partitioned": {"partition_by": "favorite_color"},
}


def person_json_to_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert JSON lines to a typed Parquet table and read it back with the address flattened."""
    path = f"{create_scratch_folder(spark, 'persons')}/table"
    persons = records.convert_to_parquet(
        read_table(spark, sf_dir, "person_lines"), path
    )
    return persons.select("*", "address.*").drop("address")


def person_partitioned_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write person records partitioned by ``favorite_color`` and read them back."""
    persons = _read_persons(spark, sf_dir).select(
        "line_no", "name", "age", "favorite_color"
    )
    return write_partitioned(
        persons, f"{create_scratch_folder(spark, 'colours')}/table", "favorite_color"
    )


def person_bucketed_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write persons to two catalog tables bucketed by name and aggregate each without a shuffle."""
    scratch_dir = create_scratch_folder(spark, "buckets")
    persons = materialize(_read_persons(spark, sf_dir))
    summaries = []
    for layout, options in BUCKETED_LAYOUTS.items():
        table_name = f"ledgerloom_persons_{layout}"
        bucketed_df = save_bucketed(
            persons, table_name, scratch_dir, "name", NAME_BUCKETS, **options
        )
        summaries.append(
            reports.summarize_ages_by_name(bucketed_df).select(
                lit(layout).alias("layout"), "*"
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def person_topic_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish person records to a topic partitioned by id and consume them as typed rows."""
    scratch_dir = create_scratch_folder(spark, "person-topic")
    topic = FolderTopic(spark, f"{scratch_dir}/topic", "persons", partitions=6)
    records.publish_persons(
        _read_persons(spark, sf_dir), topic, topic.partitions, Batch("all-persons")
    )
    sink = BatchLog(spark, f"{scratch_dir}/received")
    consumer = records.start_person_consumer(
        topic.stream(), sink, f"{scratch_dir}/checkpoint"
    )
    consumer.awaitTermination()
    return sink.read().drop("stream", "batch_no")


def shared_view_age_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count persons by age by querying a shared view from a second session."""
    return reports.count_by_age_in_new_session(
        _read_persons(spark, sf_dir), "ledgerloom_persons"
    )


def salary_average_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average salary per state using the exact average UDAF."""
    return reports.average_salary_by_state(_read_persons(spark, sf_dir))


def teenager_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build display labels and field maps for persons aged 13 to 19."""
    return reports.build_labels_for_age_range(_read_persons(spark, sf_dir), 13, 19)


def _read_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records.decode_persons(read_table(spark, sf_dir, "person_lines"))
