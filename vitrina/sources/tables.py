"""Reading the stored listing tables.

Each table is one Parquet dataset under a base folder, named after the table
(`<base>/<name>.parquet`).  Readers return lazy DataFrames so that Catalyst
can push filters and column pruning into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "raw_items",
    "bronze_listings",
    "silver_listings",
    "listing_pages",
    "brand_aliases",
    "scrape_runs",
    "run_logs",
    "site_probes",
)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Dates derived from instants (UTC days, 24-hour periods) are computed in a
    UTC session; adaptive execution re-plans joins and coalesces partitions
    from runtime statistics and splits skewed join partitions.  JSON objects
    on stored pages may repeat a key; the last one counts.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, spread: bool = False) -> DataFrame:
    """Lazy scan of table `name` under `base`.

    With `spread`, a scan that yields fewer splits than the session has cores
    is dealt round-robin over all cores (see `spread_small_scan`).
    """
    prepare_session(spark)
    df = spark.read.parquet(table_path(base, name))
    return spread_small_scan(df) if spread else df


def spread_small_scan(scan: DataFrame) -> DataFrame:
    """`scan` repartitioned round-robin over every core when it has fewer splits.

    Parquet files split only at row-group boundaries, so a small table written
    as one row group is read by a single task, and the per-row work after it
    (text parsing, JSON reading, the DOM pass) would run on one core.  Fewer
    splits than cores only happens when the table is smaller than cores times
    the split size, so the extra exchange moves a bounded amount of data; a
    large table already has many splits and is returned unchanged.  Filters
    and column pruning still reach the scan through the exchange, and a
    round-robin exchange is retried deterministically if an executor is lost.

    `scan` must be a bare file scan: counting its splits plans it without
    running anything.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= cores:
        return scan
    return scan.repartition(cores)
