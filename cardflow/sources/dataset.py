"""Read the issuer's tables from a folder, where each is a `<name>.parquet` file or subfolder."""

from pyspark.sql import DataFrame, SparkSession

from cardflow import schemas
from cardflow.sources.store import TableSource

SCHEMAS = {
    **schemas.MASTER_TABLES,
    "card_transactions": schemas.CARD_TRANSACTIONS,
    "transaction_messages": schemas.MESSAGES,
    "stream_ledger": schemas.LEDGER,
    "card_updates": schemas.CARD_UPDATES,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "csv_lines": schemas.CSV_LINES,
    "fraud_labels": schemas.FRAUD_LABELS,
}


class Dataset(TableSource):
    """Exposes each table in `SCHEMAS` as an attribute, e.g. `Dataset(spark, folder).cards`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(f"no table is named {table!r}")
        return self.read(table)

    def has(self, table: str) -> bool:
        return table in SCHEMAS

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Stream the table's files in place, with no ordering guarantee.

        Jobs that depend on arrival order must use `cardflow.sources.replay.StreamReplay` instead.
        """
        # The file source requires a directory or a glob; the braces turn the name into a glob.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
