"""Structured Streaming jobs over the edge tables.

All jobs share one pattern for exactly-once results across restarts:

* the stream's progress and state (``dropDuplicates`` on the line id) live in the
  query's checkpoint location, so a restart resumes at the first unfinished micro-batch
  and a line re-sent in a later batch is recognised. The ids seen are kept in RocksDB, on
  the executors' disks, as they outgrow memory;
* each micro-batch is applied with ``foreachBatch`` and writes only folders named after its
  batch id, replacing whatever a failed earlier attempt left there.

A batch writes what it adds, never the whole table. Additions are summed when the table is
read, and every :data:`SUM_EVERY` batches the sums so far are written, so a read stays short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.operators.cycles import matches_of_pairs
from followgraph.operators.timeline import utc_day
from followgraph.plans import hdfs
from followgraph.session import materialize
from followgraph.sources.edge_text import classify_edge_lines
from followgraph.sources.tables import EDGE_LINES_SCHEMA, FOLLOW_EDGES_SCHEMA, FOLLOW_REMOVALS_SCHEMA, cap_filter

FILES_PER_BATCH = 1000
SUM_EVERY = 50

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# -- tables of additions ------------------------------------------------------------------


def _folder(table: str, kind: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{kind}={batch_id:012d}"


def _written(spark: SparkSession, table: str, kind: str, after: int = -1) -> list[int]:
    """Ids above ``after`` of the batches whose folder of this kind is complete."""
    names = [n.removeprefix(f"{kind}=") for n in hdfs.list_children(spark, table) if n.startswith(f"{kind}=")]
    return [int(n) for n in names if int(n) > after and hdfs.committed(spark, _folder(table, kind, int(n)))]


def read_summed(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """A table of additions, its last column summed per value of the others.

    With ``before``, only sums written by earlier batches than that are used.
    """
    rows = _rows_to_combine(spark, table, schema, before)
    *keys, value = rows.columns
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def read_latest(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """A table of replaced values: of each key, the row of the latest batch. The last two
    columns are the value and the batch; ``before`` is that of :func:`read_summed`."""
    rows = _rows_to_combine(spark, table, schema, before)
    *keys, value, batch = rows.columns
    return rows.groupBy(*keys).agg(F.max_by(value, batch).alias(value), F.max(batch).alias(batch))


def _rows_to_combine(spark: SparkSession, table: str, schema: str, before: int | None) -> DataFrame:
    """The last combined rows of a table and those of all batches since."""
    sums = [b for b in _written(spark, table, "sums") if before is None or b < before]
    start = max(sums, default=-1)
    folders = [_folder(table, "sums", start)] if sums else []
    folders += [_folder(table, "batch", b) for b in _written(spark, table, "batch", start)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_additions(
    spark: SparkSession, table: str, batch_id: int, added: DataFrame, schema: str, read: Callable[..., DataFrame] = read_summed
) -> None:
    """Write what a batch adds to a table, and now and then what ``read`` makes of all batches so far."""
    added.write.mode("overwrite").parquet(_folder(table, "batch", batch_id))
    if batch_id % SUM_EVERY == SUM_EVERY - 1:
        read(spark, table, schema, before=batch_id).write.mode("overwrite").parquet(_folder(table, "sums", batch_id))


def _read_stream(spark: SparkSession, schema, source: str, files_per_batch: int) -> DataFrame:
    """Parquet files arriving under ``source`` as a stream; ``source`` may also name one
    file or a glob, in which case its folder is the base path."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if source.endswith(".parquet") and not any(ch in source for ch in "*?["):
        # A file stream watches a folder or a glob; a glob matching just this file will do.
        folder, name = source.rstrip("/").rsplit("/", 1)
        source = f"{folder}/{name[:-1]}[{name[-1]}]"
        reader = reader.option("basePath", folder)
    return reader.parquet(source)


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Run a stream over all that has arrived; the session's own choice of state store is put back."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


# -- follower counts ----------------------------------------------------------------------


COUNTS_SCHEMA = "user_id bigint, followers bigint"


def follower_counts_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep ``(user_id, followers)`` current while edge files arrive under ``source``."""
    stream = _read_stream(spark, FOLLOW_EDGES_SCHEMA, source, files_per_batch)
    fresh = (
        stream.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select("line_id", "dst")
        .dropDuplicates(["line_id"])
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
        write_additions(spark, table, batch_id, added, COUNTS_SCHEMA)

    _run(spark, fresh.writeStream.foreachBatch(apply), checkpoint)
    return read_summed(spark, table, COUNTS_SCHEMA)


# -- daily new followers ------------------------------------------------------------------


DAILY_SCHEMA = "user_id bigint, day date, follows bigint"


def daily_new_followers_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """New follows per ``(user_id, day)`` by event time; late rows count in their own day."""
    stream = _read_stream(spark, FOLLOW_EDGES_SCHEMA, source, files_per_batch)
    fresh = (
        stream.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("followed_at").isNotNull())
        .select("line_id", "dst", "followed_at")
        .dropDuplicates(["line_id"])
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        by_day = batch.groupBy(F.col("dst").alias("user_id"), utc_day(F.col("followed_at")).alias("day"))
        write_additions(spark, table, batch_id, by_day.agg(F.count(F.lit(1)).alias("follows")), DAILY_SCHEMA)

    _run(spark, fresh.writeStream.foreachBatch(apply), checkpoint)
    return read_summed(spark, table, DAILY_SCHEMA)


# -- follower surges ----------------------------------------------------------------------


SURGE_DAYS = 28
ALERTS_SCHEMA = "user_id bigint, day date, alert struct<follows: bigint, before: bigint>, batch bigint"


def follower_surge_alerts_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    min_follows: int = 5,
    factor: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Days on which an account gained far more followers than before: ``(user_id, day, follows, before)``.

    A day is an alert from ``min_follows`` new follows on, if they are more than ``factor``
    times the daily mean of the 28 days before it; ``before`` is the sum of these.

    Every batch adds to the daily counts and judges again the days it can have changed: those
    it brought follows for and the 28 after each. What it finds is published with the batch
    and replaces earlier findings, so late follows may raise, correct or withdraw an alert.
    :func:`surge_alerts` reads the alerts that stand, also while the stream runs.
    """
    stream = _read_stream(spark, FOLLOW_EDGES_SCHEMA, source, files_per_batch)
    fresh = (
        stream.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("followed_at").isNotNull())
        .select("line_id", "dst", "followed_at")
        .dropDuplicates(["line_id"])
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        by_day = batch.groupBy(F.col("dst").alias("user_id"), utc_day(F.col("followed_at")).alias("day"))
        write_additions(spark, f"{table}/daily", batch_id, by_day.agg(F.count(F.lit(1)).alias("follows")), DAILY_SCHEMA)
        added = spark.read.schema(DAILY_SCHEMA).parquet(_folder(f"{table}/daily", "batch", batch_id))
        judged = _judged_days(read_summed(spark, f"{table}/daily", DAILY_SCHEMA), added, min_follows, factor)
        write_additions(spark, f"{table}/alerts", batch_id, judged.withColumn("batch", F.lit(batch_id).cast("bigint")), ALERTS_SCHEMA, read_latest)

    _run(spark, fresh.writeStream.foreachBatch(apply), checkpoint)
    return surge_alerts(spark, table)


def _judged_days(daily: DataFrame, added: DataFrame, min_follows: int, factor: int) -> DataFrame:
    """``(user_id, day, alert)`` for the days that ``added`` can have changed; no alert is null."""
    of_touched = daily.join(added.select("user_id").distinct(), "user_id", "left_semi")
    marked = of_touched.join(added.select("user_id", "day", F.lit(1).alias("new")), ["user_id", "day"], "left")
    in_order = Window.partitionBy("user_id").orderBy(F.unix_date("day"))
    before = F.coalesce(F.sum("follows").over(in_order.rangeBetween(-SURGE_DAYS, -1)), F.lit(0)).alias("before")
    changed = F.max("new").over(in_order.rangeBetween(-SURGE_DAYS, 0)).alias("changed")
    seen = marked.select("user_id", "day", "follows", before, changed).where("changed = 1")
    surge = (F.col("follows") >= min_follows) & (SURGE_DAYS * F.col("follows") > factor * F.col("before"))
    return seen.select("user_id", "day", F.when(surge, F.struct("follows", "before")).alias("alert"))


def surge_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts published so far and not withdrawn."""
    latest = read_latest(spark, f"{table}/alerts", ALERTS_SCHEMA)
    return latest.where("alert is not null").select("user_id", "day", "alert.follows", "alert.before")


# -- triangle count -----------------------------------------------------------------------


PAIRS_SCHEMA = "src bigint, dst bigint, w bigint"


def triangles_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_id: int = 10000, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain the capped bag triangle count ``(matches, triangles)`` as edges arrive.

    A batch adds its pairs to a running pair table. Its cycles are counted once per run, when
    all that has arrived is in the table.
    """
    stream = _read_stream(spark, FOLLOW_EDGES_SCHEMA, source, files_per_batch)
    fresh = (
        stream.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & cap_filter(max_id))
        .select("line_id", "src", "dst")
        .dropDuplicates(["line_id"])
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_additions(spark, table, batch_id, batch.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")), PAIRS_SCHEMA)

    _run(spark, fresh.writeStream.foreachBatch(apply), checkpoint)
    return _triangle_counts(read_summed(spark, table, PAIRS_SCHEMA))


def _triangle_counts(pairs: DataFrame) -> DataFrame:
    return matches_of_pairs(materialize(pairs)).select("matches", F.expr("matches div 3").cast("bigint").alias("triangles"))


# -- follows and unfollows ----------------------------------------------------------------


STANDING_SCHEMA = "src bigint, dst bigint, w bigint, batch bigint"


def standing_follows_stream(
    spark: SparkSession, follows: str, removals: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep ``(src, dst, w)``, the follow lines of each pair not taken back, from two streams.

    A removal takes back the lines of its pair that were followed up to its instant, and
    those without a time, whichever arrives first. The stream's state holds the lines and the
    last removal of each pair, as many as one user has ever had for one account. A batch
    writes the pairs it touched; their latest values count.
    """
    ends = F.col("src").isNotNull() & F.col("dst").isNotNull()
    lines = _read_stream(spark, FOLLOW_EDGES_SCHEMA, follows, files_per_batch).where(ends)
    removed = _read_stream(spark, FOLLOW_REMOVALS_SCHEMA, removals, files_per_batch).where(ends)
    events = lines.select("src", "dst", F.struct("line_id", "followed_at").alias("line")).unionByName(
        removed.select("src", "dst", "removed_at"), allowMissingColumns=True
    )
    state = events.groupBy("src", "dst").agg(F.collect_set("line").alias("lines"), F.max("removed_at").alias("removed_at"))

    def stands(line):
        return F.coalesce(line["followed_at"] > F.col("removed_at"), F.col("removed_at").isNull())

    standing = state.select("src", "dst", F.size(F.filter("lines", stands)).cast("bigint").alias("w"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        write_additions(spark, table, batch_id, touched, STANDING_SCHEMA, read_latest)

    _run(spark, standing.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return read_latest(spark, table, STANDING_SCHEMA).where("w > 0").select("src", "dst", "w")


def current_follower_counts_stream(
    spark: SparkSession, follows: str, removals: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """``(user_id, followers)`` while follows and unfollows arrive, see :func:`standing_follows_stream`."""
    standing = standing_follows_stream(spark, follows, removals, table, checkpoint, files_per_batch)
    return standing.groupBy(F.col("dst").alias("user_id")).agg(F.sum("w").alias("followers"))


def current_triangles_stream(
    spark: SparkSession, follows: str, removals: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The bag triangle count ``(matches, triangles)`` of the follows that stand, without a cap.

    It is counted once per run, when all that has arrived is in the table.
    """
    return _triangle_counts(standing_follows_stream(spark, follows, removals, table, checkpoint, files_per_batch))


# -- edge line ingestion ------------------------------------------------------------------


DELIVERIES_SCHEMA = (
    "file_name string, line_no bigint, received_at timestamp, line_id bigint, src bigint, dst bigint, line string, reason string"
)


def edge_lines_stream_ingest(
    spark: SparkSession, source: str, workdir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Parse received lines as they arrive: ``(file_name, line_no, line_id, src, dst)``.

    Every batch appends its lines, parsed, to the tables ``edges``, ``quarantine`` and
    ``empty`` under its own id. A line of a file counts once, from the delivery received
    first. That may arrive in a later batch than others, so it is chosen on reading; see
    also :func:`quarantined_lines`.
    """
    stream = _read_stream(spark, EDGE_LINES_SCHEMA, source, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = F.when(F.col("src").isNotNull(), "edges").when(F.col("reason").isNotNull(), "quarantine").otherwise("empty")
        parsed = classify_edge_lines(batch).withColumn("table", table)
        parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        parsed.write.mode("overwrite").partitionBy("table").parquet(_folder(workdir, "batch", batch_id))

    _run(spark, stream.writeStream.foreachBatch(apply), checkpoint)
    edges = _first_deliveries(spark, workdir, "src", "dst").where(F.col("src").isNotNull())
    return edges.select("file_name", "line_no", "line_id", "src", "dst")


def quarantined_lines(spark: SparkSession, workdir: str) -> DataFrame:
    """Malformed lines of an ingestion, once each: ``(file_name, line_no, line_id, line, reason)``."""
    lines = _first_deliveries(spark, workdir, "line", "reason").where(F.col("reason").isNotNull())
    return lines.select("file_name", "line_no", "line_id", "line", "reason")


def _first_deliveries(spark: SparkSession, workdir: str, *columns: str) -> DataFrame:
    folders = [_folder(workdir, "batch", b) for b in _written(spark, workdir, "batch")]
    reader = spark.read.schema(DELIVERIES_SCHEMA).option("basePath", workdir)
    rows = reader.parquet(*folders) if folders else spark.createDataFrame([], DELIVERIES_SCHEMA)
    first = rows.groupBy("file_name", "line_no").agg(F.min(F.struct("received_at", "line_id", *columns)).alias("m"))
    return first.select("file_name", "line_no", "m.*")
