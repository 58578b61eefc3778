"""Run-control log and error log records of a load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig
from clubfunnel.schemas import ERROR_LOG_SCHEMA, RUN_LOG_SCHEMA

COMPLETED = "Completed"
FAILED = "Procedure Failed"


def run_audit(run_log: DataFrame, fact: DataFrame, run_key: int, succeeded: bool,
              error_text: str, end_time: dt.datetime,
              cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Close a run's row of the control log.

    The row whose run_key matches gets the row count of the whole fact, zero source and failed
    counts, the end time, the status, and its old message (NULL read as empty) followed by a
    pipe and the error text, which is empty on success. Other rows are unchanged, and if no row
    matches the log is unchanged. The fact count is a one-row aggregate broadcast to the log.
    """
    count = fact.agg(F.count(F.lit(1)).cast("int").alias("fact_rows"))
    hit = F.col("run_key") == F.lit(run_key)
    new = {
        "rows_from_source": F.lit(0),
        "rows_inserted": F.col("fact_rows"),
        "rows_failed": F.lit(0),
        "end_time": F.lit(end_time).cast("timestamp_ntz"),
        "load_status": F.lit(COMPLETED if succeeded else FAILED),
        "error_message": F.concat(F.coalesce(F.col("error_message"), F.lit("")),
                                  F.lit("|"), F.lit(error_text or "")),
    }
    joined = run_log.join(F.broadcast(count), how="cross")
    return joined.select(*[
        (F.when(hit, new[f.name]).otherwise(F.col(f.name)) if f.name in new else F.col(f.name))
        .cast(f.dataType).alias(f.name)
        for f in RUN_LOG_SCHEMA
    ])


def error_record(spark: SparkSession, run_key: int, error: BaseException,
                 procedure: str = "funnel_refresh", logged_at: dt.datetime | None = None,
                 cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The error-log row of a failed run, its message prefixed with the run key.

    Error number, severity, state and line have no Spark counterpart and stay NULL.
    """
    message = f"{cfg.error_prefix}{run_key} - {error}"
    row = (run_key, logged_at or dt.datetime.now(), None, None, None, procedure, None, message)
    return spark.createDataFrame([row], ERROR_LOG_SCHEMA)
