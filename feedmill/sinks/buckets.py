"""Hash bucketing, so that updating one country or market does not rewrite the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from feedmill.sinks.warehouse import Warehouse

NUM_BUCKETS_CONF = "spark.feedmill.buckets"


def with_bucket(warehouse: Warehouse, df: DataFrame, column: str) -> DataFrame:
    """Add the partition column `bucket`, a hash of `column`.

    The bucket count is read from the session config on first use and persisted in the warehouse.
    """
    configured_buckets = warehouse.spark.conf.get(NUM_BUCKETS_CONF, "8")
    num_buckets = int(
        warehouse.files.settled(
            f"{warehouse.root}/_buckets", lambda: configured_buckets
        )
    )
    return df.withColumn("bucket", pmod(F.hash(column), lit(num_buckets)))
