"""Structured Streaming jobs over arriving trip files.

Every job reads a stream of lines (see :mod:`fareway.streaming.source`),
parses it with the batch feed rules, and keeps its progress, state and
output under folders the caller names; restarting a job with the same
checkpoint folder resumes exactly where it stopped.

Outputs come in two kinds:

* **Append tables** (ingest, closed hours) use the
  Parquet file sink, which commits each micro-batch once through its
  metadata log, so no row is lost or written twice across restarts. The
  de-duplicating merge writes a folder per micro-batch, as below.
* **Running results** (counts, sums, moving means) are written by
  ``foreachBatch`` as a change log: each micro-batch writes the rows it
  changed into its own ``batch=<id>`` folder, replacing that folder if the
  batch is replayed, so a replay is harmless. :func:`latest_rows` reads the
  current result: per key, the row of the newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareway.functions.calendar import utc_date, utc_day_of_week, utc_hour
from fareway.functions.numeric import mean_of_pair, round_half_up
from fareway.functions.predicates import in_hours
from fareway.operators.cleaning import clean, funnel_steps, pass_counts
from fareway.operators.relational import exclude, is_small
from fareway.operators.sequence import with_previous_value
from fareway.ml.features import DURATION_FEATURES
from fareway.ml.least_squares import predicted
from fareway.schema import DOUBLE_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from fareway.sources.feed import scan_feed

PICKUP_POINT = ["pickup_longitude", "pickup_latitude"]

# Folder columns of tables that micro-batches write by pickup date.
MERGED_IN = [T.StructField("batch", T.LongType()), T.StructField("pday", T.DateType())]


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    sink=None,
    path: str | None = None,
    mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts ``df`` with its checkpoint; by default processes what is available and stops.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments, for example
    ``{"processingTime": "1 minute"}`` for a job that keeps running.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def _snapshots_root(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _complete_snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the snapshots of ``path`` whose write finished (``_SUCCESS`` present)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(_snapshots_root(path))
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], through: int | None = None) -> DataFrame:
    """The current result of a change log: per key, the row of the newest batch.

    Starts from the newest complete snapshot (see :func:`compact_changelog`)
    and reads only the batches written after it. ``through`` limits the
    result to batches up to that id.
    """
    snaps = [b for b in _complete_snapshots(spark, path) if through is None or b <= through]
    log = spark.read.parquet(path)
    if through is not None:
        log = log.where(F.col("batch") <= through)
    if snaps:
        upto = snaps[-1]
        snapshot = spark.read.parquet(f"{_snapshots_root(path)}/upto={upto}").withColumn("batch", F.lit(upto))
        log = snapshot.unionByName(log.where(F.col("batch") > upto))
    values = [c for c in log.columns if c not in set(keys) | {"batch"}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], upto: int) -> None:
    """Writes the result as of batch ``upto`` to ``<path>_snapshots/upto=<upto>``.

    Readers then skip every batch folder up to ``upto``. Nothing is deleted;
    a snapshot counts only once its write has committed, and writing the
    same snapshot again replaces it with identical rows.
    """
    latest_rows(spark, path, keys, through=upto).write.mode("overwrite").parquet(f"{_snapshots_root(path)}/upto={upto}")


def changelog_sink(path: str, keys: Sequence[str] = (), compact_every: int = 100):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    Every ``compact_every`` batches it also snapshots the result, so reading
    the current result stays bounded however long the stream runs.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_changelog(batch.sparkSession, path, list(keys), batch_id)

    return write


# Append tables -------------------------------------------------------------


def start_ingest(lines: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Appends every parsed data line (with file name and line number) to ``target``."""
    return start(scan_feed(lines), checkpoint, path=target, **kw)


def normalised_zero(c: str):
    # -0.0 equals 0.0 as a value; store one spelling so record keys compare equal.
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c)


def unseen_records(records: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The distinct ``records`` that no earlier micro-batch wrote below ``root``, with their pickup date ``pday``.

    Only earlier records of the same pickup dates are read.
    """
    new = records.withColumn("pday", utc_date("pickup_datetime"))
    if not batch_id:
        return new
    dates = [r["pday"] for r in new.select("pday").distinct().collect()]
    dated = F.col("pday").isin([d for d in dates if d is not None])
    older = _merged(records.sparkSession, root).where(F.col("batch") < batch_id)
    older = older.where(dated | F.col("pday").isNull() if None in dates else dated)
    known = older.select(*[F.col(c).alias(f"_{c}") for c in TRIP_COLUMNS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRIP_COLUMNS])
    return new.join(known, same, "left_anti")


def start_dedup_merge(lines: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Merges parsed records into ``target`` keyed by the whole record.

    A record is appended only the first time it is seen, so resent lines,
    re-delivered files and replays after a restart never add a second copy.
    Null equals null and NaN equals NaN. Nothing is held in streaming state:
    each micro-batch is compared with the records already in ``target`` that
    have one of its pickup dates, and goes to a folder of its own, which a
    replay rewrites. Read the result with :func:`merged_trips`.
    """
    parsed = scan_feed(lines, keep=()).select(
        *[normalised_zero(c) if c in DOUBLE_COLUMNS else F.col(c) for c in TRIP_COLUMNS]
    )
    root = target.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = unseen_records(batch.dropDuplicates(TRIP_COLUMNS), root, batch_id)
        new.hint("rebalance", "pday").write.mode("overwrite").partitionBy("pday").parquet(f"{root}/batch={batch_id}")

    return start(parsed, checkpoint, sink=merge, **kw)


def merged_trips(spark: SparkSession, target: str) -> DataFrame:
    """The records that :func:`start_dedup_merge` has written."""
    return _merged(spark, target).select(*TRIP_COLUMNS)


def _merged(spark: SparkSession, target: str) -> DataFrame:
    # With a schema: micro-batches without new records leave folders without files.
    return spark.read.schema(T.StructType([*TRIP_SCHEMA, *MERGED_IN])).parquet(target)


def start_duration_scoring(lines: DataFrame, model: str, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Appends the predicted duration of every usable arriving trip to ``target``.

    ``model`` is a stored table of ``term, coefficient`` for the duration
    features; it is read once, at the start, and never changed. Trips that the
    cleaning rules would remove are not scored.
    """
    spark = lines.sparkSession
    coefficients = {r.term: r.coefficient for r in spark.read.schema("term string, coefficient double").parquet(model).collect()}
    trips = clean(scan_feed(lines)).withColumns(
        {"pickup_hour": utc_hour("pickup_datetime"), "day_of_week": utc_day_of_week("pickup_datetime")}
    )
    scored = trips.select(
        "file_name", "line_no", "pickup_datetime", "trip_time_in_secs", predicted(coefficients, DURATION_FEATURES).alias("prediction")
    )
    return start(scored, checkpoint, path=target, **kw)


def start_hourly_counts(lines: DataFrame, target: str, checkpoint: str, allowance: str = "3 hours", **kw) -> StreamingQuery:
    """Trips per pickup hour, each hour written once it closes.

    An hour closes when the latest pickup seen is ``allowance`` past its
    end; rows for a closed hour arrive too late and are dropped. Rows with
    no parseable pickup time are not counted.
    """
    parsed = scan_feed(lines).where(F.col("pickup_datetime").isNotNull())
    counts = (
        parsed.withWatermark("pickup_datetime", allowance)
        .groupBy(F.window("pickup_datetime", "1 hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "trips")
    )
    return start(counts, checkpoint, path=target, **kw)


# Running results -----------------------------------------------------------


def start_rush_hour_counts(lines: DataFrame, changelog: str, checkpoint: str, compact_every: int = 100, **kw) -> StreamingQuery:
    """Running rush-hour trip count per exact pickup point; late rows still count."""
    counts = (
        scan_feed(lines)
        .where(in_hours())
        .groupBy("pickup_longitude", "pickup_latitude")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return start(counts, checkpoint, sink=changelog_sink(changelog, PICKUP_POINT, compact_every), mode="update", **kw)


def rush_hour_counts(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_rows(spark, changelog, PICKUP_POINT)


def start_vendor_sums(lines: DataFrame, changelog: str, checkpoint: str, compact_every: int = 100, **kw) -> StreamingQuery:
    """Running sums and counts of duration and distance per vendor code."""
    sums = scan_feed(lines).groupBy("vendor_id").agg(
        F.sum(F.col("trip_time_in_secs").cast("double")).alias("duration_sum"),
        F.count("trip_time_in_secs").alias("duration_n"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_n"),
    )
    return start(sums, checkpoint, sink=changelog_sink(changelog, ["vendor_id"], compact_every), mode="update", **kw)


def vendor_averages(spark: SparkSession, changelog: str) -> DataFrame:
    """Current mean duration and distance per vendor, rounded half up to 2 places."""
    sums = latest_rows(spark, changelog, ["vendor_id"])
    return sums.select(
        "vendor_id",
        round_half_up(F.try_divide(F.col("duration_sum"), F.col("duration_n"))).alias("avg_duration_secs"),
        round_half_up(F.try_divide(F.col("distance_sum"), F.col("distance_n"))).alias("avg_distance_miles"),
    )


def start_cleaning_counts(lines: DataFrame, changelog: str, checkpoint: str, compact_every: int = 100, **kw) -> StreamingQuery:
    """Running counts of rows entering and of rows passing each cleaning rule cumulatively."""
    counts = scan_feed(lines).agg(*pass_counts())
    return start(counts, checkpoint, sink=changelog_sink(changelog, [], compact_every), mode="update", **kw)


def cleaning_funnel(spark: SparkSession, changelog: str) -> DataFrame:
    """The current funnel: step, rule, removed, remaining."""
    return latest_rows(spark, changelog, []).select(F.inline(funnel_steps()))


def start_moving_distance(
    lines: DataFrame,
    excluded: DataFrame,
    history: str,
    changelog: str,
    checkpoint: str,
    hot: dict | None = None,
    compact_every: int = 100,
    buckets: int = 8,
    **kw,
) -> StreamingQuery:
    """Maintains each driver's two-trip moving mean distance as files arrive.

    Each micro-batch appends its kept trips to ``history``: a folder
    ``batch=<id>`` with one for each ``bucket``, a hash of the driver, whose
    files are sorted by UTC pickup date ``pday``. A new trip changes its own
    value and its successor's. Both it and the trip before it fall on the same
    date or on the driver's nearest date with trips, so the batch reads, in
    the buckets of its drivers, the dates on which each of them drove, and
    then only the trips of the dates next to new trips. Undated trips sort
    first, as if they had a date of their own.

    The moving mean is recomputed over those rows, and the rows whose value
    may have changed are logged: the new trips and the trip right after
    each, so a late trip re-values its successor. The per-driver state is
    the history folder, which survives restarts; a replayed batch rewrites
    its own folders. Choose ``buckets`` so that one holds about 100 MB of a
    micro-batch, and never change it for a history that exists.
    """
    parsed = exclude(scan_feed(lines), excluded, "hack_license")
    order = ["pickup_datetime"] + [c for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")] + ["file_name", "line_no"]
    hist_root = history.rstrip("/")
    out_cols = ["file_name", "line_no", "hack_license"] + [c for c in TRIP_COLUMNS if c != "hack_license"]
    # Micro-batches without trips leave folders without files, which have no schema of their own.
    hist_schema = T.StructType([*parsed.schema, *MERGED_IN, T.StructField("bucket", T.IntegerType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64("hack_license"), F.lit(buckets)).cast("int")
        placed = batch.withColumns({"bucket": bucket, "pday": utc_date("pickup_datetime")})
        placed = placed.hint("rebalance", "bucket").sortWithinPartitions("bucket", "pday")
        placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{hist_root}/batch={batch_id}")
        hist = spark.read.schema(hist_schema).parquet(hist_root).where(F.col("batch") <= batch_id)
        own = [r.bucket for r in hist.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
        hist = hist.where(F.col("bucket").isin(own))

        near = _dates_near_new_trips(hist, batch_id).persist()  # read for its dates, then joined
        rows = None
        try:
            days = [r.pday for r in near.select("pday").distinct().collect()]
            of_days = F.col("pday").isin([d for d in days if d is not None]) | (F.col("pday").isNull() if None in days else F.lit(False))
            beside = F.col("hack_license").eqNullSafe(F.col("_driver")) & F.col("pday").eqNullSafe(F.col("_pday"))
            dates = near.select(F.col("hack_license").alias("_driver"), F.col("pday").alias("_pday"))
            dates = F.broadcast(dates) if is_small(dates) else dates.hint("shuffle_hash")
            value = F.struct(F.col("trip_distance").alias("d"), (F.col("batch") == batch_id).alias("n"))
            rows = hist.where(of_days).join(dates, beside, "left_semi").select(*out_cols, value.alias("_v")).persist()
            with_prev = with_previous_value(rows, "hack_license", order, "_v", "_prev", **(hot or {}))
            changed = with_prev.where(F.col("_v.n") | F.coalesce(F.col("_prev.n"), F.lit(False)))
            changed.select(
                *out_cols, mean_of_pair(F.col("trip_distance"), F.col("_prev.d")).alias("sliding_avg_distance")
            ).hint("rebalance").write.mode("overwrite").parquet(f"{changelog.rstrip('/')}/batch={batch_id}")
        finally:
            near.unpersist()
            if rows is not None:
                rows.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_changelog(spark, changelog, ["file_name", "line_no"], batch_id)

    return start(parsed, checkpoint, sink=process, **kw)


def _dates_near_new_trips(history: DataFrame, batch_id: int) -> DataFrame:
    """``hack_license, pday``: the dates with new trips of a driver, and the driver's nearest dates before and after."""
    dates = history.groupBy("hack_license", "pday").agg(F.max(F.col("batch") == batch_id).alias("_new"))
    by_date = Window.partitionBy("hack_license").orderBy(F.col("pday").asc_nulls_first())
    beside = F.max("_new").over(by_date.rowsBetween(-1, 1))
    return dates.withColumn("_near", beside).where("_near").select("hack_license", "pday")


def moving_distance(spark: SparkSession, changelog: str) -> DataFrame:
    """The current moving-distance result, one row per parsed line."""
    latest = latest_rows(spark, changelog, ["file_name", "line_no"])
    cols = ["file_name", "line_no", "hack_license"] + [c for c in TRIP_COLUMNS if c != "hack_license"] + ["sliding_avg_distance"]
    return latest.select(*cols)
