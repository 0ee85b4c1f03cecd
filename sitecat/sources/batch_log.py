"""An append-only Parquet table with one partition per batch, readable by any Parquet reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitecat.errors import ConfigurationError
from sitecat.sources import storage
from sitecat.sources.schemas import LONG, build_schema
from sitecat.sources.tables import empty_frame


class BatchLog:
    """A log of ``schema`` rows at ``path``. Partition writes are atomic, and a replayed batch overwrites its own."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        if storage.exists(self._spark, f"{self._path}/batch={batch_id + 1}"):
            raise ConfigurationError(
                f"{self._path} is past batch {batch_id}; has its stream lost its checkpoint?"
            )
        with storage.replacing(
            self._spark, f"{self._path}/batch={batch_id}"
        ) as staging_path:
            df.select(*self._schema.fieldNames()).write.parquet(staging_path)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those with a batch ID less than ``before``."""
        if not storage.has_glob_match(self._spark, f"{self._path}/batch=*"):
            return empty_frame(self._spark, self._schema)
        partitioned_schema = StructType(
            self._schema.fields + build_schema(batch=LONG).fields
        )
        df = self._spark.read.schema(partitioned_schema).parquet(self._path)
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )
