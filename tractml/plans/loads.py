"""New loads of readings: merge them, keep their history and the fences current, and refit
the price model when that pays off."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.operators.curate import READING_KEY, READING_PRECEDENCE, curate_readings, merge_readings
from tractml.operators.evaluation import metrics_by_split
from tractml.operators.features import complete_rows
from tractml.operators.history import periods
from tractml.operators.models import PREDICTION
from tractml.operators.sketches import fences_so_far, summarized
from tractml.operators.split import keyed_split
from tractml.plans.housing import KEY, HousingJob, price_unit
from tractml.schemas import ENGINEERED_FEATURES, LABEL, RAW_FEATURES, TRACT_READINGS
from tractml.session import Workspace

#: Readings loaded from this moment on are the newest load.
NEWEST_LOAD = "2024-01-01 00:00:00+00:00"


def loaded_before(moment: str):
    """True for readings loaded before ``moment`` (with its time zone)."""
    return F.col("loaded_at") < F.lit(moment).cast("timestamp")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tract-years whose current reading differs between two curated tables, the second
    made from the first by a merge: ``action`` is ``inserted`` or ``replaced``."""
    old = before.select(*READING_KEY, F.col(KEY).alias("old_reading_id"), F.col(LABEL).alias("old_price"))
    new = after.select(*READING_KEY, F.col(KEY).alias("new_reading_id"), F.col(LABEL).alias("new_price"))
    return (new.join(old, list(READING_KEY), "left")
            .where("old_reading_id is null or old_reading_id <> new_reading_id")
            .select(*READING_KEY, F.when(F.col("old_reading_id").isNull(), "inserted").otherwise("replaced")
                    .alias("action"), "old_reading_id", "new_reading_id", "old_price", "new_price"))


def _written(ws: Workspace, df: DataFrame, *name: str) -> DataFrame:
    if not ws.exists(*name):
        df.write.mode("overwrite").parquet(ws.path(*name))
    return ws.spark.read.schema(df.schema).parquet(ws.path(*name))


def curated_earlier(job: HousingJob) -> DataFrame:
    """The curated table of all loads before the newest, written once."""
    readings = job.readings().select(*TRACT_READINGS.fieldNames())
    return _written(job.ws, curate_readings(readings.where(loaded_before(NEWEST_LOAD))), "load", "before")


def merge_latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the newest load into the curated table of all earlier ones; the tract-years
    whose reading changed. The old table, the merged one and the changes are written."""
    job = HousingJob(spark, tables_dir)
    before = curated_earlier(job)
    readings = job.readings().select(*TRACT_READINGS.fieldNames())
    after = _written(job.ws, merge_readings(before, readings.where(~loaded_before(NEWEST_LOAD))), "load", "after")
    return _written(job.ws, changed_rows(before, after), "load", "changes")


def _service_unit(ws: Workspace, role: str, train: DataFrame) -> PipelineModel:
    """The unit of a role, fitted and saved if it isn't there, and reloaded."""
    if not ws.exists("service", role):
        price_unit().fit(train).write().overwrite().save(ws.path("service", role))
        ws.commit("service", role)
    return PipelineModel.load(ws.path("service", role))


def retrain_and_promote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the price model fitted before the newest load with one fitted on all
    readings, on validation rows of that load; the better one is in service.

    Each unit has its own folder, so the current one stays as it is. The written result
    names the one in service, which :func:`unit_in_service` loads.
    """
    job = HousingJob(spark, tables_dir)

    def split_rows(curated: DataFrame) -> DataFrame:
        return keyed_split(complete_rows(curated, [*RAW_FEATURES, LABEL]), KEY)

    everything = split_rows(job.curated())
    earlier = split_rows(curated_earlier(job))
    held = everything.where("split = 'val'").where(~loaded_before(NEWEST_LOAD))
    found = []
    for role, rows in (("current", earlier), ("candidate", everything)):
        train = rows.where("split = 'train'")
        n_fit = train.count()
        n_val, *errors = held.count(), None, None, None
        if n_fit:
            scored = _service_unit(job.ws, role, train).transform(held)
            errors = metrics_by_split(scored, LABEL, PREDICTION, "split", ["val"]).select("rmse", "mae", "r2").first()
        found.append((role, n_fit, n_val, *errors))
    (_, n_current, n_val, old, *_), (_, _, _, new, *_) = found
    promoted = not n_current or (n_val > 0 and new < old)
    rows = [(*row, (row[0] == "candidate") == promoted) for row in found]
    report = spark.createDataFrame(rows, "role string, n_fit bigint, n_val bigint, rmse double, mae double, "
                                         "r2 double, in_service boolean")
    return _written(job.ws, report.coalesce(1), "service", "report")


def unit_in_service(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved price model that won the last comparison."""
    role = retrain_and_promote_model(spark, tables_dir).where("in_service").first()["role"]
    return PipelineModel.load(HousingJob(spark, tables_dir).ws.path("service", role))


def reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the curated readings with the time in which it was current.

    :func:`tractml.operators.history.current_at` rebuilds the curated table of any time from
    it, and so the data that a past model was trained on.
    """
    job = HousingJob(spark, tables_dir)
    readings = job.readings().select(*TRACT_READINGS.fieldNames())
    return _written(job.ws, periods(readings, READING_KEY, READING_PRECEDENCE, "loaded_at"), "load", "history")


def load_summaries(job: HousingJob, readings: DataFrame, name: str) -> DataFrame:
    """Summaries of the train rows among ``readings`` for each month of loading, written
    once as ``name``. Repeated deliveries count once, corrections beside what they correct."""
    rows = complete_rows(readings.dropDuplicates([KEY]), [*RAW_FEATURES, LABEL])
    train = job.engineer.transform(keyed_split(rows, KEY).where("split = 'train'"))
    month = F.trunc("loaded_at", "month").alias("load_month")
    return _written(job.ws, summarized(train.select(month, *ENGINEERED_FEATURES), "load_month", ENGINEERED_FEATURES),
                    "load_summaries", name)


def fences_after_each_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier fences of the engineered features as they stood after each monthly load.

    Each load is read once, for its summary. The newest loads are taken in by themselves:
    only their readings are scanned, and the stored summaries stand for all earlier ones.
    """
    job = HousingJob(spark, tables_dir)
    earlier = load_summaries(job, job.readings().where(loaded_before(NEWEST_LOAD)), "earlier")
    newest = load_summaries(job, job.readings().where(~loaded_before(NEWEST_LOAD)), "newest")
    return fences_so_far(earlier.union(newest), "load_month")
