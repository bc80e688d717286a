"""Event-time figures of the follow stream and ordered scans over it.

Running aggregates over one global order (input order, or keys as text) would put every
row in one task with a plain window. Here the order is cut into buckets that are
contiguous in that order and whose number is bounded; one small aggregate gives each
bucket's total, an exclusive scan over the (bounded, broadcast) bucket table gives its
offset, and the running value inside a bucket is a window partitioned by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.functions.columns import text_key
from followgraph.session import materialize

# Input-order scans cut the line-id range into about one bucket per this many ids, with
# at least MIN_ORDER_BUCKETS and at most MAX_ORDER_BUCKETS buckets (the bucket table is
# broadcast, so its size is bounded whatever the data).
IDS_PER_ORDER_BUCKET = 1 << 20
MIN_ORDER_BUCKETS = 64
MAX_ORDER_BUCKETS = 1 << 20


def _scan_offsets(totals: DataFrame, bucket: str, value: str, combine: str) -> DataFrame:
    """Exclusive running ``sum`` or ``max`` of ``value`` over buckets in order (bounded table)."""
    order = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    agg = F.sum(value) if combine == "sum" else F.max(value)
    return totals.select(bucket, agg.over(order).alias("_offset"))


def text_order_buckets(table: DataFrame, key: str, buckets: int) -> DataFrame:
    """``table`` with its key as text ``_t`` and a bucket ``_b``: ranges of about equally many
    keys, measured from the keys. Written once, as a second run could draw other ranges."""
    keyed = table.withColumn("_t", text_key(F.col(key))).repartitionByRange(buckets, "_t")
    return materialize(keyed.withColumn("_b", F.spark_partition_id()))


def running_sum_in_text_order(table: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, running)``: sum of ``value`` over rows whose key, as decimal text, is at most
    this key's text. Keys must be unique. There are as many buckets as shuffle partitions."""
    buckets = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = text_order_buckets(table.select(key, value), key, buckets)
    totals = keyed.groupBy("_b").agg(F.sum(value).alias("_total"))
    offsets = F.broadcast(_scan_offsets(totals, "_b", "_total", "sum"))
    inside = Window.partitionBy("_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    return keyed.join(offsets, "_b").select(
        key, (F.coalesce(F.col("_offset"), F.lit(0)) + F.sum(value).over(inside)).alias("running")
    )


def late_follows(lines: DataFrame, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Lines whose event time is more than ``lateness`` behind the latest event time of any
    earlier line (by ``line_id``): ``(line_id, src, dst, followed_at, lag_seconds)``.

    ``lines`` holds one row per ``line_id`` with ``src, dst, followed_at``.
    """
    bounds = lines.agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi"))
    span = F.col("hi") - F.col("lo") + 1
    buckets = F.least(
        F.lit(MAX_ORDER_BUCKETS), F.greatest(F.lit(MIN_ORDER_BUCKETS), F.ceil(span / F.lit(IDS_PER_ORDER_BUCKET)))
    )
    width = F.greatest(F.lit(1), F.ceil(span / buckets))
    bucketed = lines.crossJoin(F.broadcast(bounds)).withColumn(
        "_b", ((F.col("line_id") - F.col("lo")) / width).cast("bigint")
    )
    totals = bucketed.groupBy("_b").agg(F.max("followed_at").alias("_top"))
    offsets = F.broadcast(_scan_offsets(totals, "_b", "_top", "max"))
    before = Window.partitionBy("_b").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = bucketed.join(offsets, "_b").select(
        "line_id", "src", "dst", "followed_at",
        F.greatest(F.col("_offset"), F.max("followed_at").over(before)).alias("high"),
    )
    behind = F.unix_micros(F.col("high")) - F.unix_micros(F.col("followed_at"))
    late = scanned.where(
        F.col("followed_at").isNotNull() & F.col("high").isNotNull() & (behind > F.lit(lateness_seconds * 1_000_000))
    )
    return late.select(
        "line_id", "src", "dst", "followed_at", F.floor(behind / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")
    )


def utc_day(col: Column) -> Column:
    """UTC calendar date of an event time, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))


def daily_new_followers(lines: DataFrame) -> DataFrame:
    """New follow rows per followed user and UTC day of the follow: ``(user_id, day, follows)``."""
    dated = lines.where(F.col("followed_at").isNotNull()).select(
        F.col("dst").alias("user_id"), utc_day(F.col("followed_at")).alias("day")
    )
    return dated.groupBy("user_id", "day").agg(F.count(F.lit(1)).cast("bigint").alias("follows"))


# The scan of a pair's history sorts; it is cut into this many times the usual tasks, so that each holds less.
PERIOD_TASKS = 4


def follow_periods(edges: DataFrame, removals: DataFrame) -> DataFrame:
    """``(src, dst, started_at, ended_at, lines)``: when each user followed each account.

    ``edges`` is an edge bag with ``followed_at``. A follow lasts until the pair's first
    removal at or after it, so follows that share that removal make up one period. It is
    open (``ended_at`` null) if no removal came. Rows without a time or an endpoint take no part.
    """
    follows = (
        edges.where(F.col("followed_at").isNotNull())
        .groupBy("src", "dst", F.col("followed_at").alias("at"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    ends = removals.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("removed_at").isNotNull())
    ends = ends.select("src", "dst", F.col("removed_at").alias("at"), F.lit(0).cast("bigint").alias("lines")).distinct()
    # Latest first, a removal before the follows of its instant: the last one seen is the next in time.
    backwards = Window.partitionBy("src", "dst").orderBy(F.col("at").desc(), "lines").rowsBetween(Window.unboundedPreceding, 0)
    ended_at = F.min(F.when(F.col("lines") == 0, F.col("at"))).over(backwards)
    tasks = PERIOD_TASKS * int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    history = follows.union(ends).repartition(tasks, "src", "dst")
    timed = history.withColumn("ended_at", ended_at).where("lines > 0")
    periods = timed.groupBy("src", "dst", "ended_at").agg(F.min("at").alias("started_at"), F.sum("lines").alias("lines"))
    return periods.select("src", "dst", "started_at", "ended_at", "lines")


RETENTION_DAYS = (30, 90, 180, 365)


def follow_retention(periods: DataFrame, seen_until: DataFrame, days: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """``(month, age_days, follows, kept, share)``: how many follows begun in a month still stood at an age.

    ``periods`` come from :func:`follow_periods`; ``seen_until`` is one row and column, the
    latest time of the data. A follow counts at the ages that it could have reached by then.
    """
    periods = periods.select("started_at", "ended_at").crossJoin(F.broadcast(seen_until.toDF("seen_until")))
    aged = periods.withColumn("age_days", F.explode(F.array(*map(F.lit, days))))
    then = F.timestamp_micros(F.unix_micros("started_at") + F.col("age_days") * F.lit(86_400_000_000))
    counted = aged.where(then <= F.col("seen_until")).groupBy(F.trunc("started_at", "month").alias("month"), "age_days").agg(
        F.count(F.lit(1)).alias("follows"), F.count(F.when(F.col("ended_at").isNull() | (F.col("ended_at") > then), 1)).alias("kept")
    )
    return counted.withColumn("share", F.col("kept") / F.col("follows"))
