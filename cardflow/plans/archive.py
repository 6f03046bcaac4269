"""Archive ledger rows permanently in a Parquet table partitioned by transaction date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit
from pyspark.sql.types import StructField, StructType

from cardflow.functions.money import total
from cardflow.functions.predicates import has, is_accepted
from cardflow.functions.times import truncate_to_day
from cardflow.schemas import LEDGER, TEXT
from cardflow.sources.files import Location

UNKNOWN_DAY = "unknown"

_ARCHIVE_SCHEMA = StructType([*LEDGER, StructField("day", TEXT)])
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived rows with their `day` column. Filters on `day` prune partitions."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(archive_path)


def archive_delivery(batch_df: DataFrame, archive_path: str) -> None:
    """Append the rows whose `seq` isn't archived yet, partitioned by day.

    The write is idempotent and append-only, and touches only partitions with new rows. Batches may
    therefore repeat, overlap or arrive out of order, and an interrupted one can be retried. Don't
    run batches concurrently. Rows without a timestamp go to the `UNKNOWN_DAY` partition, and a row
    without a `seq` fails the batch.
    """
    spark, seq = batch_df.sparkSession, col("seq")
    min_seq, max_seq, missing_seq_count = batch_df.agg(
        F.min(seq), F.max(seq), count_if(~has("seq"))
    ).first()
    if missing_seq_count:
        raise ValueError("ledger rows need a seq to be archived exactly once")
    Location(spark, archive_path).make_folder()
    # Files are sorted by `seq`, so predicate pushdown skips data outside the batch's range.
    existing_df = (
        read_archive(spark, archive_path)
        .select(seq)
        .where(seq.between(min_seq, max_seq))
    )
    new_rows_df = batch_df.select(*LEDGER.names).join(existing_df, "seq", "left_anti")
    day = coalesce(truncate_to_day("timestamp").cast("string"), lit(UNKNOWN_DAY))
    # Rebalancing writes one file for a small partition and still splits a large one across tasks.
    rebalanced_df = (
        new_rows_df.dropDuplicates(["seq"])
        .withColumn("day", day)
        .hint("rebalance", "day")
    )
    writer = rebalanced_df.sortWithinPartitions("day", seq).write.option(
        _SUCCESS_MARKER_SETTING, False
    )
    writer.mode("append").partitionBy("day").parquet(archive_path)


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Compute control totals for each archived day."""
    return archive_df.groupBy("day").agg(
        count("*").alias("row_count"),
        count_distinct("card_id").alias("card_count"),
        count_if(is_accepted()).alias("accepted"),
        total("amount", is_accepted()).alias("accepted_amount"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
