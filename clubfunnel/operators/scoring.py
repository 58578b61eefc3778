"""Propensity scores: will an attended consultation convert, will an agreement be renewed.

Features and labels are built with windows over each member's own timeline (no pairing of
every consultation with every sale), and the models are Spark ML logistic regressions, so
training and scoring run on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, PPV, FunnelConfig
from clubfunnel.operators.sequences import carry_last
from clubfunnel.operators.staging import (
    SALE_ORDER, checkpointed, partitions_of, sale_identity,
)

INTAKE_ANSWERS = ("interest", "monthly_budget", "trained_before", "distance_km")
USAGE_FIGURES = ("sessions_booked", "attended_share", "trainer_rating")


def _with_unknowns(names: tuple[str, ...]) -> tuple[str, ...]:
    return names + tuple(f"{n}_unknown" for n in names)


CONVERSION_FEATURES = ("is_ppv", "prior_consults", "prior_sales", "day_of_week",
                       "month_of_year", "tenure_days", *_with_unknowns(INTAKE_ANSWERS))
RENEWAL_FEATURES = ("is_ppv", "renew_type_0", "renew_type_1", "renew_type_2", "term_days",
                    "prior_sales", "prior_renewals", *_with_unknowns(USAGE_FIGURES))


def _known_or_zero(source: str, names: tuple[str, ...]) -> list[F.Column]:
    """Fields of a struct column as numbers, 0 where NULL, each with a flag that says so."""
    fields = {n: F.col(source)[n].cast("double") for n in names}
    return [*[F.coalesce(v, F.lit(0.0)).alias(n) for n, v in fields.items()],
            *[v.isNull().cast("double").alias(f"{n}_unknown") for n, v in fields.items()]]


def usage_by_agreement(agreement: DataFrame, usage: DataFrame) -> DataFrame:
    """How much each agreement id was used in its first 30 days; its latest version counts."""
    share = F.col("sessions_attended") / F.nullif(F.col("sessions_booked"), F.lit(0))
    return agreement.select("agreement_key", "agreement_id").join(usage, "agreement_key").groupBy(
        "agreement_id"
    ).agg(F.max_by(F.struct("sessions_booked", share.alias("attended_share"), "trainer_rating"),
                   F.struct("measured_on", "agreement_key")).alias("usage"))


def consultation_outcomes(consults: DataFrame, sales: DataFrame, gym_member: DataFrame,
                          date_detail: DataFrame, intake: DataFrame, today: dt.date,
                          window_days: int = 30,
                          cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attended consultations with features and whether a sale followed within the window.

    One row per segment, member, club number, club key and calendar day with an attended
    consultation. Consultations and sales of a member at a club number form one timeline
    (ordered by day, consultations before same-day sales). Counts of earlier rows come from a
    running-sum carry, and the next sale on or after the consultation day from a look-back over
    the reversed timeline, both split across tasks for very active members. The answers are those
    of the last form that the member filled in for a consultation of that day. ``converted`` is
    NULL while the window has not fully passed by ``today``.
    """
    days = F.broadcast(date_detail.select(F.col("date_id").alias("start_date_key"),
                                          F.col("calendar_date").alias("day"), "day_of_week"))
    units = (consults.where(F.col("current_status_key") == cfg.showed_status)
             .join(days, "start_date_key")
             .join(intake, ["event_key", "customer_key"], "left")
             .groupBy("segment", "customer_key", "club_id", "club_key", "day", "day_of_week")
             .agg(F.max_by(F.struct(*INTAKE_ANSWERS), F.struct("submitted_ts", "intake_key"))
                  .alias("answers")))
    sale_days = sales.select("segment", "customer_key", "club_id",
                             F.col("sale_date").alias("day")).distinct()
    timeline = units.withColumn("kind", F.lit(0)).unionByName(
        sale_days.withColumn("kind", F.lit(1)), allowMissingColumns=True
    ).withColumns({
        "rev_day": -F.datediff("day", F.lit(dt.date(1970, 1, 1))),
        "rev_kind": -F.col("kind"),
        "rev_club": -F.col("club_key"),
    })
    keys = ["segment", "customer_key", "club_id"]
    is_sale = F.col("kind") == 1
    counted = carry_last(timeline, keys, ["day", "kind", "club_key"], {}, partitions_of(sales),
                         checkpointed, sums={"prior_sales": is_sale.cast("long"),
                                             "prior_consults": (~is_sale).cast("long")})
    scored = carry_last(counted, keys, ["rev_day", "rev_kind", "rev_club"],
                        {"next_sale": F.when(is_sale, F.col("day"))}, partitions_of(sales),
                        checkpointed).where(F.col("kind") == 0)
    window_end = F.date_add("day", window_days)
    joined = scored.join(gym_member.select("customer_key", "join_date"), "customer_key", "left")
    return joined.select(
        "segment", "customer_key", "club_id", "club_key", F.col("day").alias("consult_date"),
        (F.col("segment") == PPV).cast("double").alias("is_ppv"),
        F.col("prior_consults").cast("double").alias("prior_consults"),
        F.col("prior_sales").cast("double").alias("prior_sales"),
        F.col("day_of_week").cast("double").alias("day_of_week"),
        F.month("day").cast("double").alias("month_of_year"),
        F.coalesce(F.datediff("day", "join_date"), F.lit(0)).cast("double").alias("tenure_days"),
        *_known_or_zero("answers", INTAKE_ANSWERS),
        F.when(window_end <= F.lit(today),
               F.coalesce(F.col("next_sale") <= window_end, F.lit(False)))
        .alias("converted"),
    )


def agreement_outcomes(renewal_rows: DataFrame, usage: DataFrame, today: dt.date,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Training sale rows with features and whether the member's next sale renewed them.

    ``renewed`` is NULL while the grace window after the expiry is still open and the row has
    not been renewed yet; ``active`` marks those rows, which are the ones to score. A row is
    renewed when some renewal row names it as its preceding row. ``usage`` comes from
    ``usage_by_agreement``.
    """
    keys = ["segment", "customer_key"]
    renewed_rows = (renewal_rows.where(F.col("is_renewal"))
                    .select(*keys, F.col("prev_ident").alias("ident"))
                    .distinct().withColumn("next_renews", F.lit(True)))
    counted = carry_last(renewal_rows, keys, list(SALE_ORDER), {}, partitions_of(renewal_rows),
                         checkpointed, sums={"prior_sales_n": F.lit(1).cast("long"),
                                             "prior_renewals_n":
                                                 F.col("is_renewal").cast("long")})
    rows = counted.withColumn("ident", sale_identity()).alias("r").join(
        renewed_rows.alias("n"),
        (F.col("r.segment") == F.col("n.segment"))
        & (F.col("r.customer_key") == F.col("n.customer_key"))
        & F.col("r.ident").eqNullSafe(F.col("n.ident")),
        "left",
    ).select("r.*", F.coalesce(F.col("n.next_renews"), F.lit(False)).alias("next_renews"))
    rows = rows.where(F.col("expiry").isNotNull()).join(usage, "agreement_id", "left")
    grace_end = F.last_day(F.add_months(F.to_date("expiry"), cfg.renewal_grace_months))
    open_window = grace_end >= F.lit(today)
    rt = F.col("renew_type")
    return rows.select(
        "segment", "customer_key", "agreement_id", "club_key", "sale_date", "expiry",
        grace_end.alias("renewal_window_end"),
        (F.col("segment") == PPV).cast("double").alias("is_ppv"),
        *[F.coalesce(rt == k, F.lit(False)).cast("double").alias(f"renew_type_{k}")
          for k in (0, 1, 2)],
        F.coalesce(F.datediff("end_date", "start_date"), F.lit(0)).cast("double")
        .alias("term_days"),
        F.col("prior_sales_n").cast("double").alias("prior_sales"),
        F.col("prior_renewals_n").cast("double").alias("prior_renewals"),
        *_known_or_zero("usage", USAGE_FIGURES),
        F.when(F.col("next_renews"), F.lit(True))
        .when(~open_window, F.lit(False)).alias("renewed"),
        (open_window & ~F.col("next_renews")).alias("active"),
    )


def fit_logistic(train: DataFrame, features: tuple[str, ...], label: str):
    """A logistic-regression pipeline fitted on rows with a known label."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01, standardization=True)
    data = train.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, model]).fit(data)


def score(model, rows: DataFrame) -> DataFrame:
    """Rows with ``score``: the model's probability of the positive class."""
    return model.transform(rows).withColumn(
        "score", vector_to_array("probability").getItem(1)
    ).drop("features", "rawPrediction", "probability", "prediction")


def holdout_auc(model, rows: DataFrame, label: str) -> float:
    """Area under the ROC curve on labelled rows the model was not trained on."""
    data = rows.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    evaluator = BinaryClassificationEvaluator(labelCol="label",
                                              rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(data))
