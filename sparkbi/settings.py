"""Size limits, set through Spark config, that tune work distribution. None affects results, files or requests."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Broadcast threshold for lookup tables, compared against their measured size.
BROADCAST_BYTES = Limit("spark.sparkbi.broadcastBytes", 32 * 1024 * 1024)

# Approximate maximum number of rows that one task writes to an exported file.
ROWS_PER_CHUNK = Limit("spark.sparkbi.rowsPerChunk", 2_000_000)

# Maximum number of requests a task sends before persisting their results; approximate for unordered requests.
REQUESTS_PER_WAVE = Limit("spark.sparkbi.requestsPerWave", 10_000)

# Approximate input size per micro-batch, so that a large backlog is committed incrementally.
BYTES_PER_BATCH = Limit("spark.sparkbi.bytesPerBatch", 256 * 1024**3)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
