"""Performance settings read from the Spark configuration. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting in the session configuration."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Keys with more rows than this are treated as skewed and spread across multiple tasks.
ROWS_PER_GROUP = IntSetting("spark.carespine.rowsPerGroup", 50_000)

# Maximum direct comparisons per name; larger blocks are indexed or tiled.
DIRECT_BLOCK_NAMES = IntSetting("spark.carespine.directBlockNames", 1_000)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the compression codec for large tables: the session's if set, otherwise Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
