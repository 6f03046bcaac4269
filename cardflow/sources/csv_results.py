"""Read and write results as CSV with headers, losslessly for other tools and downstream jobs."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    get,
    lit,
    map_keys,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from cardflow.functions.text_forms import try_parse
from cardflow.operators.csv_records import split_records, with_field_texts
from cardflow.sources.csv_files import read_records
from cardflow.sources.files import Location

# RFC 4180: a quote is escaped by another quote and nothing else is special. By default Spark
# would escape with a backslash, and then with a NUL character.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_ATTACHMENTS_DIR = "_attached"


def write_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    schema: StructType,
    **attachments: DataFrame,
) -> str:
    """Write the schema's columns, in schema order, to `<folder>/<name>` and return that path.

    Files are written to a staging folder and moved into place once complete, so a failed export
    leaves the previous one intact. A replaced export is kept under `<folder>/_replaced`, which
    Spark and most other readers skip because of the underscore. The `attachments` are written
    alongside the files, as Parquet tables in a subfolder that is skipped for the same reason.
    """
    parent = Location(rows.sparkSession, folder)
    run_id = f"{name}-{uuid.uuid4().hex}"
    staging = parent / f"_drafts/{run_id}"
    target = parent / name
    string_df = rows.select(*(col(column).cast("string") for column in schema.names))
    string_df.write.csv(
        staging.path,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    for label, attachment_df in attachments.items():
        attachment_df.write.parquet(f"{staging.path}/{_ATTACHMENTS_DIR}/{label}")
    if target.exists():
        target.move_to(parent / f"_replaced/{run_id}")
    staging.move_to(target)
    return target.path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read result files in parallel splits, matching schema columns against each file's header.

    Only `seq` and `updated_at` are optional. Results feed updates in which nulls overwrite stored
    values, so a missing column, an unclosed quote or a value invalid for its type fails the job.
    """
    lines = read_records(
        spark.read.text(path, lineSep="\n"), lit("results"), numbered=False
    )
    required_cols = lit(
        [name for name in schema.names if name not in ("seq", "updated_at")]
    )
    missing_col = get(array_except(required_cols, map_keys("positions")), 0)
    records = split_records(lines, "results", lacking=missing_col)
    error = when(col("unclosed"), concat(lit("unclosed quote: "), "line"))
    error = error.otherwise(concat("file_name", lit(" lacks the column "), "lacking"))
    validated_fields = when(error.isNull(), col("fields")).otherwise(raise_error(error))
    string_df = with_field_texts(
        records.withColumn("fields", validated_fields), schema.names
    )
    return string_df.select(
        *(_cast_strict(field).alias(field.name) for field in schema)
    )


def read_attachment(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """Read the attachment `name` that `write_csv` saved at `path`, or return None if absent."""
    location = Location(spark, path) / f"{_ATTACHMENTS_DIR}/{name}"
    return spark.read.parquet(location.path) if location.exists() else None


def _cast_strict(field: StructField) -> Column:
    text, dtype = col(field.name), field.dataType
    if dtype == StringType():
        return text
    # Stored timestamps may have fractional seconds, which the senders' text format doesn't allow.
    value = (
        text.try_cast(dtype) if dtype == TimestampNTZType() else try_parse(text, dtype)
    )
    cast_error = raise_error(concat(lit(f"unfit value in column {field.name}: "), text))
    return when(text.isNotNull(), coalesce(value, cast_error))
