"""Staging of members, consultations, invoice dates and training sales.

These are the inputs of every funnel measure. None of them depends on the run date except the
final ``sale_day <= today`` filter of the training sales, so a chain of loads can stage once and
reuse the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig, PPV, STD
from clubfunnel.functions import add_days, day_start, decode_day_key, norm_text

CONSULTATION_COLUMNS = (
    "segment", "club_id", "club_key", "customer_key", "start_date_key", "event_key",
    "event_id", "current_status_key", "deleted_at",
)

SALE_COLUMNS = (
    "segment", "agreement_id", "sale_date_key", "customer_key", "club_id", "club_key",
    "start_date", "end_date", "sale_date", "expiry", "renew_type",
)

# Order of a member's sales when looking for the preceding one: the start date, then enough
# further columns to make the order total.
SALE_ORDER = (
    "start_date", "agreement_id", "club_key", "sale_date_key", "expiry", "end_date",
    "renew_type", "club_id",
)


def member_segments(gym_member: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members who count, tagged 'ppv' (pay-per-visit type) or 'std' (any other type).

    Test members are dropped; a NULL test flag counts as not a test member. A member whose type
    is NULL belongs to neither segment. The type is the member's current one and applies to
    their whole history.
    """
    return (
        gym_member
        .where(~F.coalesce(F.col("is_test_member"), F.lit(False))
               & F.col("current_type_key").isNotNull())
        .select(
            "customer_key",
            F.when(F.col("current_type_key") == cfg.ppv_type, F.lit(PPV))
            .otherwise(F.lit(STD)).alias("segment"),
        )
    )


def consultation_rows(appointment: DataFrame, attendance: DataFrame, segments: DataFrame,
                      club: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, more: tuple[str, ...] = ()) -> DataFrame:
    """Consultation attendee rows with segment, club number and deletion time, not deduplicated.

    ``more`` names further columns of ``appointment`` or ``attendance`` to keep.

    Every measure counts distinct values or takes a minimum or maximum, so repeated rows need no
    shuffle of their own here. Deletion time NULL becomes the never-deleted sentinel.
    """
    appts = appointment.where(F.col("event_type_key") == cfg.consultation_type).select(
        "event_key", "event_id", "club_key", "start_date_key",
        F.coalesce(F.col("deleted_at"), F.lit(cfg.never_deleted).cast("timestamp_ntz"))
        .alias("deleted_at"),
        *[c for c in more if c in appointment.columns],
    )
    return (
        appts
        .join(attendance.select("event_key", "customer_key", "current_status_key",
                                *[c for c in more if c in attendance.columns]), "event_key")
        .join(segments, "customer_key")
        .join(club.select("club_key", "club_id"), "club_key")
        .select(*CONSULTATION_COLUMNS, *more)
    )


def consultations(appointment: DataFrame, attendance: DataFrame, segments: DataFrame,
                  club: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct consultation attendee rows per segment.

    No calendar filter: day keys missing from the calendar (such as -1) are kept. One attendee
    with two statuses gives two rows; a NULL status is kept.
    """
    return consultation_rows(appointment, attendance, segments, club, cfg).distinct()


def invoice_dates(pt_invoice: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest cancellation time and latest paid time per agreement id, in one pass.

    Rows are grouped by agreement id with NULL as a group of its own. ``has_cancellation`` and
    ``has_payment`` tell whether the group holds any cancellation invoice or any paid invoice.
    min and max combine map-side, so even a very large group (such as the NULL id) is reduced
    before the shuffle.
    """
    is_cancel = norm_text("invoice_type") == F.lit(cfg.cancellation_type)
    is_paid = F.col("invoice_status") == cfg.paid_status
    return pt_invoice.groupBy("agreement_id").agg(
        F.min(F.when(is_cancel, F.col("response_ts"))).alias("cancellation_ts"),
        F.max(F.when(is_paid, F.col("response_ts"))).alias("last_payment_ts"),
        F.max(is_cancel).alias("has_cancellation"),
        F.max(is_paid).alias("has_payment"),
    )


def cancellation_dates(pt_invoice: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest cancellation invoice time per agreement id, whatever the invoice's status."""
    return pt_invoice.where(norm_text("invoice_type") == F.lit(cfg.cancellation_type)).groupBy(
        "agreement_id").agg(F.min("response_ts").alias("cancellation_ts"))


def last_payment_dates(pt_invoice: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest paid invoice time per agreement id, whatever the invoice type."""
    return pt_invoice.where(F.col("invoice_status") == cfg.paid_status).groupBy(
        "agreement_id").agg(F.max("response_ts").alias("last_payment_ts"))


def expiry_column() -> F.Column:
    """Expiry of an agreement joined to its invoice dates; the first matching rule wins.

    A cancellation ends the agreement at once. Otherwise renew type 0 ends on the end date,
    type 1 a renewal cycle later, and type 2 a billing cycle after the last payment (else after
    the end date). Any other type has no expiry, and a NULL input makes its rule NULL.
    """
    end = day_start(decode_day_key("end_date_key"))
    return (
        F.when(F.col("cancellation_ts").isNotNull(), F.col("cancellation_ts"))
        .when(F.col("renew_type") == 0, end)
        .when(F.col("renew_type") == 1, add_days("renewal_cycle", end))
        .when(F.col("renew_type") == 2,
              add_days("billing_cycle", F.coalesce(F.col("last_payment_ts"), end)))
    )


def with_expiry(agreement: DataFrame, dates: DataFrame) -> DataFrame:
    """Agreements with an ``expiry`` column from their invoice dates (exact id match)."""
    return (
        agreement
        .join(dates.select("agreement_id", "cancellation_ts", "last_payment_ts"),
              "agreement_id", "left")
        .withColumn("expiry", expiry_column())
    )


def agreement_expiration(agreement: DataFrame, pt_invoice: DataFrame,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expiry of every agreement row."""
    return with_expiry(agreement, invoice_dates(pt_invoice, cfg)).select(
        "agreement_key", "agreement_id", "expiry"
    )


def training_agreements(agreement: DataFrame, agreement_type: DataFrame,
                        agreement_status: DataFrame,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Agreements whose type and whose current status both belong to training contracts.

    The status lookup is tested only for its category, so cancelled agreements still count.
    Both lookups have a fixed handful of rows and are broadcast.
    """
    types = agreement_type.where(norm_text("agreement_type") == F.lit(cfg.training_type))
    statuses = agreement_status.where(norm_text("agreement_type") == F.lit(cfg.training_type))
    return (
        agreement
        .join(F.broadcast(types.select("agreement_type_key")), "agreement_type_key", "left_semi")
        .join(F.broadcast(statuses.select(
            F.col("agreement_status_key").alias("current_status_key"))),
            "current_status_key", "left_semi")
    )


def sale_candidates(agreement: DataFrame, agreement_party: DataFrame,
                    agreement_type: DataFrame, agreement_status: DataFrame, club: DataFrame,
                    segments: DataFrame, date_detail: DataFrame, pt_invoice: DataFrame,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Training sale rows before deduplication, with the producing agreement's fields.

    A row is one party of a training agreement with a positive relationship value, at a club
    in a sales country, whose customer is in a segment, and whose sale key is in the calendar.
    """
    sale_days = F.broadcast(date_detail.select(
        F.col("date_id").alias("sale_date_key"),
        F.col("calendar_date").alias("sale_day"),
        F.col("first_day_of_month").alias("month_start"),
        F.col("last_day_of_month").alias("month_end"),
    ))
    sales_clubs = club.where(norm_text("country").isin(*cfg.sales_countries)).select(
        "club_key", "club_id"
    )
    agreements = with_expiry(
        training_agreements(agreement, agreement_type, agreement_status, cfg)
        .join(sale_days, "sale_date_key"),
        invoice_dates(pt_invoice, cfg),
    ).select(
        "agreement_key", "agreement_id", "sale_date_key", "sale_day", "month_start",
        "month_end", "renew_type", "renewal_cycle", "billing_cycle", "end_date_key",
        "last_payment_ts", "expiry",
        decode_day_key("start_date_key").alias("start_date"),
        decode_day_key("end_date_key").alias("end_date"),
        decode_day_key("sale_date_key").alias("sale_date"),
    )
    parties = agreement_party.where(F.col("relationship_value") > 0).select(
        "agreement_key", "customer_key", "club_key"
    )
    return (
        parties
        .join(sales_clubs, "club_key")
        .join(segments, "customer_key")
        .join(agreements, "agreement_key")
    )


def staged_sales(agreement: DataFrame, agreement_party: DataFrame, agreement_type: DataFrame,
                 agreement_status: DataFrame, club: DataFrame, segments: DataFrame,
                 date_detail: DataFrame, pt_invoice: DataFrame,
                 cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct training sale rows for every run date, before the ``sale_day <= today`` filter.

    Beyond the sale columns it carries ``sale_day`` (the calendar date of the sale key, which a
    load compares with its run date) and the sale month's bounds. Repeats are
    removed before and after a shuffle on all columns, so a member with very many sales spans
    several tasks.
    """
    rows = sale_candidates(agreement, agreement_party, agreement_type, agreement_status, club,
                           segments, date_detail, pt_invoice, cfg)
    return distinct_sales(rows)


def distinct_sales(candidates: DataFrame) -> DataFrame:
    """The distinct sale rows among ``sale_candidates``."""
    return candidates.select(*SALE_COLUMNS, "sale_day", "month_start", "month_end").distinct()


def sales_as_of(staged: DataFrame, today: dt.date) -> DataFrame:
    """Staged sales visible to a load on ``today``: sold on or before that day."""
    return staged.where(F.col("sale_day") <= F.lit(today))


def training_sales(agreement: DataFrame, agreement_party: DataFrame, agreement_type: DataFrame,
                   agreement_status: DataFrame, club: DataFrame, segments: DataFrame,
                   date_detail: DataFrame, pt_invoice: DataFrame, today: dt.date,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct personal-training sale rows per segment, sold by ``today``.

    A row is one party of a training agreement with a positive relationship value, at a club in
    a sales country, whose customer is in a segment, and whose sale day is in the calendar.
    One agreement can give several rows (one per customer and club). No history floor.
    """
    staged = staged_sales(agreement, agreement_party, agreement_type, agreement_status, club,
                          segments, date_detail, pt_invoice, cfg)
    return sales_as_of(staged, today).select(*SALE_COLUMNS)


def sale_identity() -> F.Column:
    """The ordering columns of a sale row, which identify it within its member."""
    return F.struct(*[F.col(c) for c in SALE_ORDER])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back, with its lineage cut."""
    return df.checkpoint(eager=True)


def partitions_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def previous_expiration(sales: DataFrame) -> DataFrame:
    """Adds ``prev_expiry``: the expiry of the same member's preceding sale, across all clubs.

    A member's sales are ordered by start date (then agreement id, club key, sale key and
    expiry, ascending with NULLs first). An agreement linked to two clubs gives two rows, so the
    second can take the first's expiry. ``prev_club_key``, ``prev_agreement_id`` and
    ``prev_ident`` (its ordering columns) describe the preceding row. The look-back uses carry_last, so a member with a very large share of
    all sales is split across tasks instead of landing in one window partition.
    """
    from clubfunnel.operators.sequences import carry_last
    prev = F.struct(F.col("expiry").alias("expiry"), F.col("agreement_id").alias("agreement_id"),
                    F.col("club_key").alias("club_key"), sale_identity().alias("ident"))
    out = carry_last(sales, ["segment", "customer_key"], list(SALE_ORDER), {"_prev": prev},
                     partitions_of(sales), checkpointed)
    return out.select(
        *[c for c in sales.columns],
        F.col("_prev.expiry").alias("prev_expiry"),
        F.col("_prev.agreement_id").alias("prev_agreement_id"),
        F.col("_prev.club_key").alias("prev_club_key"),
        F.col("_prev.ident").alias("prev_ident"),
    )


def renewal_flag(cfg: FunnelConfig = DEFAULT_CONFIG) -> F.Column:
    """A sale renews when sold by the end of the second month after the previous expiry."""
    window_end = F.last_day(F.add_months(F.to_date("prev_expiry"), cfg.renewal_grace_months))
    return F.col("prev_expiry").isNotNull() & (F.col("sale_date") <= window_end)
