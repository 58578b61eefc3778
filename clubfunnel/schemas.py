"""Declared schemas of the warehouse tables, the fact table and the logs."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": T.DecimalType(18, 2), "double": T.DoubleType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable StructType from "name type, name type, ..." with the types above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "club": _struct(
        "club_key bigint, club_id string, club_name string, country string, "
        "is_domestic boolean, brand string, is_test_club boolean, open_date date, "
        "close_date date"
    ),
    "gym_member": _struct(
        "customer_key bigint, member_number string, home_club_key bigint, "
        "is_test_member boolean, current_type_key int, join_date date, "
        "updated_at timestamp_ntz"
    ),
    "appointment": _struct(
        "event_key bigint, event_id string, club_key bigint, start_date_key int, "
        "start_ts timestamp_ntz, event_type_key int, deleted_at timestamp_ntz, notes string, "
        "load_ts timestamp_ntz"
    ),
    "attendance": _struct(
        "event_key bigint, customer_key bigint, current_status_key int, "
        "status_ts timestamp_ntz, load_ts timestamp_ntz"
    ),
    "agreement": _struct(
        "agreement_key bigint, agreement_id string, agreement_type_key int, "
        "current_status_key int, sale_date_key int, start_date_key int, end_date_key int, "
        "renew_type int, renewal_cycle int, billing_cycle int, updated_at timestamp_ntz"
    ),
    "agreement_party": _struct(
        "relationship_key bigint, agreement_key bigint, customer_key bigint, club_key bigint, "
        "relationship_value decimal(18,2), party_role string"
    ),
    "pt_invoice": _struct(
        "invoice_key bigint, agreement_id string, club_key bigint, invoice_type string, "
        "invoice_status int, amount decimal(18,2), response_ts timestamp_ntz, "
        "response_text string, load_ts timestamp_ntz"
    ),
    "agreement_type": _struct("agreement_type_key int, agreement_type string"),
    "agreement_status": _struct(
        "agreement_status_key int, status_name string, agreement_type string"
    ),
    "date_detail": _struct(
        "date_id int, calendar_date date, first_day_of_month date, last_day_of_month date, "
        "month int, year int, day_of_week int"
    ),
    "task_run": _struct(
        "run_key bigint, task_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "rows_from_source int, rows_inserted int, rows_failed int, load_status string, "
        "error_message string"
    ),
    "consultation_intake": _struct(
        "intake_key bigint, event_key bigint, customer_key bigint, submitted_ts timestamp_ntz, "
        "goal string, interest int, monthly_budget decimal(18,2), trained_before boolean, "
        "distance_km double"
    ),
    "agreement_usage": _struct(
        "agreement_key bigint, sessions_booked int, sessions_attended int, trainer_rating int, "
        "measured_on date"
    ),
}

# Read by the propensity scores only; the funnel works without them.
SCORING_TABLES = ("consultation_intake", "agreement_usage")
SOURCE_TABLES = tuple(name for name in SOURCE_SCHEMAS if name not in SCORING_TABLES)

# The fourteen measures of a fact row, standard segment first.
STD_MEASURES = (
    "scheduled", "showed", "other_day", "same_day", "same_day_members", "renewed", "total",
)
PPV_MEASURES = (
    "scheduled_ppv", "showed_ppv", "other_day_ppv", "same_day_ppv", "renewed_ppv", "total_ppv",
)
MEASURES = STD_MEASURES + PPV_MEASURES

FACT_SCHEMA = _struct(
    "fact_key int, club_key bigint, club_number string, month_start date, month_end date, "
    + ", ".join(f"{m} int" for m in MEASURES)
    + ", created_date timestamp_ntz, created_by bigint"
)
FACT_COLUMNS = tuple(FACT_SCHEMA.fieldNames())

# Business columns of the reporting view.
VIEW_COLUMNS = ("club_number", "month_start", "month_end") + MEASURES

RUN_LOG_SCHEMA = SOURCE_SCHEMAS["task_run"]

ERROR_LOG_SCHEMA = _struct(
    "run_key bigint, logged_at timestamp_ntz, error_number int, error_severity int, "
    "error_state int, error_procedure string, error_line int, error_message string"
)
