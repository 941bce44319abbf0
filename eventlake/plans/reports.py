"""Traffic reports over the typed flow table.

Repeated and corrected records are one row there, so they count once and with their latest values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .flows import flow_table
from .typed import typed_rows, url_host

TOP_HOSTS = 10
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def periods_since_epoch(time: Column, seconds: int) -> Column:
    """Number of whole periods between 1970 and ``time`` in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / seconds)


def busiest_hosts(typed: DataFrame, top: int = TOP_HOSTS) -> DataFrame:
    """The ``top`` web hosts with the most bytes of each UTC day. Hosts with equal bytes share a rank, and all stay.

    Rows without a number of bytes add a record and no bytes; rows without an end time or a host are left out. Each
    task ranks its own hosts and passes on only those that can still be among the first, so a day with very many
    hosts doesn't meet in one task.
    """
    day = F.date_from_unix_date(periods_since_epoch(F.col("end_time"), DAY_SECONDS).cast("int"))
    hosts = (typed.select(day.alias("day"), url_host(F.col("url")).alias("host"), "bytes")
             .where(F.col("day").isNotNull() & F.col("host").isNotNull())
             .groupBy("day", "host")
             .agg(F.count(F.lit(1)).alias("records"),
                  F.sum(F.coalesce("bytes", F.lit(0)).cast("decimal(19,0)")).cast("decimal(38,0)").alias("bytes")))
    by_bytes = Window.partitionBy("day").orderBy(F.col("bytes").desc())
    return (hosts.withColumn("rank", F.rank().over(by_bytes)).where(F.col("rank") <= top)
            .select("day", "rank", "host", "records", "bytes"))


def silent_hours(typed: DataFrame) -> DataFrame:
    """The longest runs of full UTC hours without a record of a sensor, between its first and its last record.

    Rows are reduced to one per sensor and hour before they are put in order, so a sensor's share of the records
    doesn't matter.
    """
    hours = (typed.select("sensor", periods_since_epoch(F.col("end_time"), HOUR_SECONDS).alias("hour"))
             .where(F.col("sensor").isNotNull() & F.col("hour").isNotNull()).distinct())
    following = F.lead("hour").over(Window.partitionBy("sensor").orderBy("hour"))
    empty = F.col("following") - F.col("hour") - 1
    return hours.withColumn("following", following).where(empty > 0).select(
        "sensor", F.timestamp_seconds((F.col("hour") + 1) * HOUR_SECONDS).alias("gap_start"),
        F.timestamp_seconds(F.col("following") * HOUR_SECONDS).alias("gap_end"), empty.alias("hours"))


def top_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten web hosts with the most bytes on each day, for the daily traffic report."""
    return busiest_hosts(typed_rows(flow_table(spark, data_dir), columns=["url", "end_time", "bytes"]))


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hours in which a sensor recorded nothing, to spot failed or disconnected probes."""
    return silent_hours(typed_rows(flow_table(spark, data_dir), columns=["sensor", "end_time"]))
