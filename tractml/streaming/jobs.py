"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads a landing folder as a file stream (new files are picked up in arrival
order, ``maxFilesPerTrigger`` bounds a micro-batch), keeps its progress in a checkpoint
folder, and writes either through Spark's exactly-once file sink or through
``foreachBatch`` into one output folder per epoch. A replayed epoch after a restart
overwrites its own folder, so no row is written twice and none is lost.

The functions start a query and return it; :func:`run_to_end` drives a query until the
landing folder is drained (``availableNow``), which is how a scheduled job runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tractml.functions.columns import is_missing
from tractml.operators.curate import READING_KEY, READING_PRECEDENCE, curate_readings
from tractml.plans.scoring import first_requests, flatten_features, score_rows
from tractml.schemas import LABEL, RAW_FEATURES, SCORE_REQUESTS, SURVEY_LINES, TRACT_READINGS
from tractml.session import committed
from tractml.sources.survey import (
    INGEST_SCHEMA,
    QUARANTINE_SCHEMA,
    bad_rows,
    good_rows,
    parsed_lines,
)

EPOCH = "epoch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _source(spark: SparkSession, landing_dir: str, schema, max_files: int) -> DataFrame:
    # Files count as new whatever their modification time, however late they are delivered.
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("maxFileAge", "36500d").parquet(landing_dir))


def _epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Write a micro-batch to ``<path>/epoch=<id>``, replacing a replayed epoch."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")
    return write


def run_to_end(query_factory: Callable[..., StreamingQuery], *args, **kwargs) -> None:
    """Start a query with an ``availableNow`` trigger and wait until it drains."""
    query = query_factory(*args, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on the executors' disks, so that
    it may outgrow their memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


# ---- survey ingest --------------------------------------------------------------------

def start_survey_ingest(spark: SparkSession, landing_dir: str, rows_dir: str,
                        quarantine_dir: str, checkpoint_dir: str, max_files: int = 1,
                        available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Ingest delivered survey files as they land; each landing file holds whole
    survey files. Typed rows and quarantined lines go to their own tables."""
    lines = _source(spark, landing_dir, SURVEY_LINES, max_files)

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Parse once; both outputs read the persisted result.
        parsed = parsed_lines(batch).persist()
        try:
            good_rows(parsed).write.mode("overwrite").parquet(f"{rows_dir}/{EPOCH}={epoch_id}")
            bad_rows(parsed).write.mode("overwrite").parquet(
                f"{quarantine_dir}/{EPOCH}={epoch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_epochs(spark: SparkSession, path: str, schema) -> DataFrame:
    """All epochs written by a foreachBatch job, without the epoch column."""
    cols = schema.fieldNames() if hasattr(schema, "fieldNames") else [
        part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.read.parquet(path).select(*cols)


def read_ingested(spark: SparkSession, rows_dir: str) -> DataFrame:
    return read_epochs(spark, rows_dir, INGEST_SCHEMA)


def read_quarantined(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return read_epochs(spark, quarantine_dir, QUARANTINE_SCHEMA)


# ---- readings upsert ------------------------------------------------------------------

def start_readings_upsert(spark: SparkSession, landing_dir: str, table_dir: str,
                          checkpoint_dir: str, max_files: int = 1, compact_every: int = 50,
                          available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keep the current reading of every (tract_id, survey_year) as loads arrive.

    Each micro-batch is reduced to its winning readings, which are appended as changes.
    The rule for winners is associative, so no state is kept: re-deliveries and replays do
    not change a winner, and late corrections win by revision whenever they load. Every
    ``compact_every`` epochs the table is written whole, so that reading it costs one
    version and the changes since. Older versions and changes are never read again and
    can be expired by age.
    """
    readings = _source(spark, landing_dir, TRACT_READINGS, max_files)

    def write(batch: DataFrame, epoch_id: int) -> None:
        curate_readings(batch).write.mode("overwrite").parquet(f"{table_dir}/kind=change/{EPOCH}={epoch_id}")
        if epoch_id and epoch_id % compact_every == 0:
            current_readings(spark, table_dir, epoch_id).write.mode("overwrite").parquet(
                f"{table_dir}/kind=version/{EPOCH}={epoch_id}")

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def current_readings(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The upserted table: its newest finished version (older than the epoch ``before``, if
    given) merged with all changes since."""
    schema = T.StructType([*TRACT_READINGS.fields, T.StructField("kind", T.StringType()),
                           T.StructField(EPOCH, T.LongType())])
    rows = spark.read.schema(schema).option("basePath", table_dir).parquet(table_dir)
    versions = rows.where("kind = 'version'").select(EPOCH).distinct().orderBy(F.desc(EPOCH)).collect()
    newest = next((v[EPOCH] for v in versions if (before is None or v[EPOCH] < before)
                   and committed(spark, f"{table_dir}/kind=version/{EPOCH}={v[EPOCH]}")), -1)
    kept = rows.where((F.col("kind") == "change") & (F.col(EPOCH) > newest)
                      | (F.col("kind") == "version") & (F.col(EPOCH) == newest))
    return curate_readings(kept.select(*TRACT_READINGS.fieldNames()))


# ---- request scoring ------------------------------------------------------------------

def _unseen_requests(batch: DataFrame, epoch_id: int, seen_dir: str) -> DataFrame:
    """The earliest delivery of each request in a micro-batch, without the requests that an
    earlier epoch wrote to ``seen_dir``."""
    first = first_requests(batch)
    if not epoch_id:
        return first
    seen = (batch.sparkSession.read.schema(f"request_id long, {EPOCH} long").parquet(seen_dir)
            .where(F.col(EPOCH) < epoch_id).select("request_id"))
    # Both sides grow with the feed, so neither is sent whole to the driver and every task.
    return first.join(seen.hint("merge"), "request_id", "left_anti")


def start_request_scoring(spark: SparkSession, unit: PipelineModel, landing_dir: str,
                          out_dir: str, checkpoint_dir: str, max_files: int = 1,
                          available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Score requests as they arrive with the saved unit, once per request_id.

    Of the deliveries in a micro-batch the earliest counts, and ids that an earlier epoch
    scored are skipped. Nothing is dropped for being late, and no state is kept: the
    written scores tell which ids are done.
    """
    requests = _source(spark, landing_dir, SCORE_REQUESTS, max_files)

    def write(batch: DataFrame, epoch_id: int) -> None:
        first = _unseen_requests(batch, epoch_id, out_dir)
        score_rows(unit, flatten_features(first)).select(
            "request_id", "tract_id", "status", "prediction").write.mode("overwrite").parquet(
            f"{out_dir}/{EPOCH}={epoch_id}")

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def start_request_drift(spark: SparkSession, engineer, fences, landing_dir: str, out_dir: str,
                        checkpoint_dir: str, feature_cols, max_files: int = 1,
                        available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Daily drift of incoming requests against the train fences, kept current.

    Requests count once, as in scoring, however late they come, and pass the saved
    interaction stage. Each epoch writes what it adds to each day of arrival: for each
    feature the count, mean and squared deviations, and the values outside its train
    fences. :func:`daily_drift` adds these up.
    """
    requests = _source(spark, landing_dir, SCORE_REQUESTS, max_files)
    bounds = {c: (lo, up) for c, _, _, lo, up in fences}
    aggs, parts = [], []
    for i, c in enumerate(feature_cols):
        v = F.col(c)
        ok = F.when(v.isNotNull() & ~F.isnan(v), v)
        lo, up = bounds.get(c, (None, None))
        outside = F.isnan(v)
        if lo is not None and up is not None:
            outside = outside | (v < F.lit(lo)) | (v > F.lit(up))
        aggs += [F.count(ok).alias(f"n{i}"), F.avg(ok).alias(f"m{i}"),
                 (F.var_pop(ok) * F.count(ok)).alias(f"d{i}"), F.count(v).alias(f"p{i}"),
                 F.count_if(v.isNotNull() & outside).alias(f"o{i}")]
        parts.append(f"'{c}', n{i}, m{i}, d{i}, p{i}, o{i}")

    def write(batch: DataFrame, epoch_id: int) -> None:
        first = _unseen_requests(batch, epoch_id, f"{out_dir}/seen").persist()
        try:
            first.select("request_id").write.mode("overwrite").parquet(f"{out_dir}/seen/{EPOCH}={epoch_id}")
            rows = engineer.transform(flatten_features(first.where("features is not null")))
            rows.groupBy(F.to_date("received_at").alias("day")).agg(*aggs).select("day", F.expr(
                f"stack({len(parts)}, {', '.join(parts)}) as (feature, n, mean, deviation, n_present, n_outside)")
            ).write.mode("overwrite").parquet(f"{out_dir}/days/{EPOCH}={epoch_id}")
        finally:
            first.unpersist()

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def daily_drift(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day of arrival and feature: ``n, mean, std`` and ``share_outside`` of all epochs
    written so far by :func:`start_request_drift`."""
    of_day = Window.partitionBy("day", "feature")
    parts = spark.read.parquet(f"{out_dir}/days").withColumn(
        "whole_mean", F.try_divide(F.sum(F.col("n") * F.col("mean")).over(of_day), F.sum("n").over(of_day)))
    between = F.col("n") * (F.col("mean") - F.col("whole_mean")) ** 2
    n = F.sum("n")
    return parts.groupBy("day", "feature").agg(
        n.alias("n"), F.first("whole_mean").alias("mean"),
        F.when(n >= 2, F.sqrt(F.sum(F.col("deviation") + between) / (n - 1))).alias("std"),
        F.try_divide(F.sum("n_outside"), F.sum("n_present")).alias("share_outside"))


# ---- running profiles ------------------------------------------------------------------

def start_missing_profile(spark: SparkSession, landing_dir: str, out_dir: str,
                          checkpoint_dir: str, max_files: int = 1, available_now: bool = False,
                          interval: str = "1 minute") -> StreamingQuery:
    """Running missing-value counts per column of the readings feed (every delivered row
    counts). The state is one row of counts; each epoch writes a full snapshot."""
    readings = _source(spark, landing_dir, TRACT_READINGS, max_files)
    fields = TRACT_READINGS.fields
    counts = readings.agg(F.count(F.lit(1)).alias("_n"), *[
        F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)])

    def write(batch: DataFrame, epoch_id: int) -> None:
        pairs = ", ".join(f"'{f.name}', _m{i}" for i, f in enumerate(fields))
        snap = batch.select(F.expr(f"stack({len(fields)}, {pairs}) as (column_name, n_missing)"),
                            F.col("_n").alias("n_rows"))
        snap.select("column_name", "n_rows", "n_missing").coalesce(1).write.mode(
            "overwrite").parquet(f"{out_dir}/{EPOCH}={epoch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, interval).start()


def start_feature_moments(spark: SparkSession, landing_dir: str, out_dir: str,
                          checkpoint_dir: str, max_files: int = 1, dedup_horizon: str | None = None,
                          available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Running count, mean and sample std of each raw feature and PRICE over distinct
    readings (a re-delivered reading_id counts once).

    Without ``dedup_horizon`` every seen reading_id stays in the (distributed) state
    store on disk, so the result is exact whatever the arrival order. With a horizon such as
    ``"7 days"``, ids older than the loaded_at watermark are forgotten, which bounds the
    state for feeds that deliver in load order.
    """
    readings = _source(spark, landing_dir, TRACT_READINGS, max_files)
    if dedup_horizon:
        distinct = readings.withWatermark("loaded_at", dedup_horizon) \
            .dropDuplicates(["reading_id", "loaded_at"])
    else:
        distinct = readings.dropDuplicates(["reading_id"])
    cols = [*RAW_FEATURES, LABEL]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        ok = F.when(v.isNotNull() & ~F.isnan(v), v)
        aggs += [F.count(ok).alias(f"_n{i}"), F.avg(ok).alias(f"_m{i}"),
                 F.stddev_samp(ok).alias(f"_s{i}")]
    moments = distinct.agg(*aggs)

    def write(batch: DataFrame, epoch_id: int) -> None:
        parts = ", ".join(f"'{c}', _n{i}, _m{i}, CASE WHEN _n{i} >= 2 THEN _s{i} END"
                          for i, c in enumerate(cols))
        snap = batch.select(F.expr(f"stack({len(cols)}, {parts}) as (column_name, n, mean, std)"))
        snap.select("column_name", F.col("n").cast("long"), "mean", "std").coalesce(1).write.mode(
            "overwrite").parquet(f"{out_dir}/{EPOCH}={epoch_id}")

    writer = (moments.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    with _state_on_disk(spark):
        return _trigger(writer, available_now, interval).start()


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest epoch of a snapshot-per-epoch output."""
    snaps = spark.read.parquet(out_dir)
    last = snaps.agg(F.max(EPOCH).alias("_last"))
    return snaps.join(last, snaps[EPOCH] == last["_last"]).drop(EPOCH, "_last")
