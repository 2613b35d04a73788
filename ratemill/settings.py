"""Library-specific Spark settings. They tune how work is partitioned and executed, and never affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a lookup table to broadcast. For Parquet, this is the compressed size of its columns.
BROADCAST_BYTES = Setting("spark.ratemill.broadcastBytes", 8 << 20)

# Groups with more rows than this are treated as skewed and split across multiple tasks.
SKEW_THRESHOLD_ROWS = Setting("spark.ratemill.crowdedRows", 100_000)

# Inputs up to this size are repartitioned before parsing, because Spark reads them with too few tasks.
SMALL_INPUT_BYTES = Setting("spark.ratemill.smallInputBytes", 16 << 20)

# Target bucket size when bucketing a stored table's monthly partition by source.
BYTES_PER_BUCKET = Setting("spark.ratemill.bytesPerBucket", 128 << 20)

# Target size of the Parquet input for each sort or aggregation task.
BYTES_PER_TASK = Setting("spark.ratemill.bytesPerTask", 8 << 20)
