"""Reference SQL of the funnel jobs, for checking them against an independent engine.

Each statement states in plain SQL (DuckDB dialect, over views named like the warehouse
tables) what a job returns for the run date 2025-01-10. They are written in the direct form of
the rules, with separate segments and a real inequality join, so comparing the jobs with them
checks the rewrites the jobs use.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _with(body: str) -> str:
    return "WITH " + (_DIR / "segments_cte.sql").read_text() + "\n" + body


REPORTING_MONTH = """
SELECT max(first_day_of_month) AS month_start, max(last_day_of_month) AS month_end
FROM date_detail
WHERE first_day_of_month >= DATE '2019-01-01' AND first_day_of_month <= DATE '2025-01-10'
  AND date_diff('day', last_day_of_month, DATE '2025-01-10') >= 10
"""

CLUB_MONTH_SPINE = _with("SELECT * FROM spine")
MEMBER_SEGMENTS = _with("SELECT * FROM seg")
CONSULTATIONS = _with("SELECT * FROM cons")
CANCELLATION_DATES = _with("SELECT * FROM canc")
LAST_PAYMENT_DATES = _with("SELECT * FROM pay")
AGREEMENT_EXPIRATION = _with("SELECT * FROM expi")
TRAINING_SALES = _with("SELECT * FROM sales")
PREVIOUS_EXPIRATION = _with("SELECT * FROM lagged")
SCHEDULED_SHOWED = _with("SELECT * FROM sched")
SAME_DAY_CONVERSIONS = _with("SELECT * FROM same")
OTHER_DAY_SALES = _with("SELECT * FROM other")
RENEWALS = _with("SELECT * FROM renew")
FUNNEL_MEASURES_RECOMPUTE = _with("SELECT * FROM recompute")
FUNNEL_ENTRY_SLICE = _with("""
SELECT sp.club_key, sp.club_number, sp.month_start, sp.month_end,
       coalesce(a.scheduled, 0) AS scheduled, coalesce(a.showed, 0) AS showed
FROM spine sp
LEFT JOIN sched a ON a.segment = 'std' AND a.club_key = sp.club_key AND a.month_start = sp.month_start
WHERE sp.month_start = DATE '2024-12-01'
""")

_BY_SEGMENT = """
byseg AS (
  SELECT club_key, month_start, 'std' AS segment, scheduled, showed, other_day, same_day,
         same_day_members, renewed, total FROM recompute
  UNION ALL
  SELECT club_key, month_start, 'ppv', scheduled_ppv, showed_ppv, other_day_ppv, same_day_ppv,
         NULL, renewed_ppv, total_ppv FROM recompute
)
"""

FUNNEL_CONVERSION_RATES = _with(", " + _BY_SEGMENT + """
SELECT club_key, month_start, segment, scheduled, showed, same_day, other_day,
  CASE WHEN scheduled <> 0 THEN showed / scheduled END AS show_rate,
  CASE WHEN showed <> 0 THEN same_day / showed END AS same_day_rate
FROM byseg
""")

COUNTRY_MONTH_ROLLUP = _with("""
SELECT lower(rtrim(c.country)) AS country, r.month_start, count(*) AS clubs,
  sum(r.scheduled) AS scheduled, sum(r.showed) AS showed, sum(r.total) AS total,
  sum(r.scheduled_ppv) AS scheduled_ppv, sum(r.showed_ppv) AS showed_ppv,
  sum(r.total_ppv) AS total_ppv
FROM recompute r JOIN club c ON c.club_key = r.club_key
GROUP BY 1, 2
""")

FUNNEL_ROLLUP_CUBE = _with("""
SELECT CASE grouping(country, year) WHEN 0 THEN 'country_year' WHEN 1 THEN 'country'
            ELSE 'all' END AS level,
  country, year, sum(scheduled) AS scheduled, sum(showed) AS showed, sum(total) AS total,
  sum(total_ppv) AS total_ppv
FROM (SELECT lower(rtrim(c.country)) AS country, year(r.month_start) AS year, r.*
      FROM recompute r JOIN club c ON c.club_key = r.club_key) x
GROUP BY ROLLUP (country, year)
""")

CLUB_TREND_MOM = _with("""
SELECT a.club_key, a.month_start, a.total + a.total_ppv AS agreements,
  b.total + b.total_ppv AS prev_agreements,
  (a.total + a.total_ppv) - (b.total + b.total_ppv) AS change
FROM recompute a
LEFT JOIN recompute b ON b.club_key = a.club_key
  AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
""")

TOP_CLUBS_BY_CONVERSION = _with("""
SELECT * FROM (
  SELECT month_start, club_key, club_number, same_day + same_day_ppv AS conversions,
    rank() OVER (PARTITION BY month_start ORDER BY same_day + same_day_ppv DESC) AS rank
  FROM recompute) x
WHERE conversions > 0 AND rank <= 10
""")

FUNNEL_LONG_FORMAT = _with("""
SELECT club_key, month_start, CASE WHEN measure LIKE '%_ppv' THEN 'ppv' ELSE 'std' END AS segment,
  replace(measure, '_ppv', '') AS measure, value
FROM (UNPIVOT (SELECT club_key, month_start, scheduled, showed, other_day, same_day,
                      same_day_members, renewed, total, scheduled_ppv, showed_ppv, other_day_ppv,
                      same_day_ppv, renewed_ppv, total_ppv FROM recompute)
      ON COLUMNS(* EXCLUDE (club_key, month_start)) INTO NAME measure VALUE value)
""")

CHAIN_MONTHLY_TOTALS = _with(", " + _BY_SEGMENT + """
SELECT month_start, segment, count(*) AS clubs, sum(scheduled) AS scheduled,
  sum(showed) AS showed, sum(other_day) AS other_day, sum(same_day) AS same_day,
  sum(same_day_members) AS same_day_members, sum(renewed) AS renewed, sum(total) AS total
FROM byseg GROUP BY 1, 2
""")

_JOURNEY = """
journey AS (
  SELECT c.customer_key, c.segment, count(DISTINCT c.event_id) AS consultations,
    min(d.calendar_date) AS first_consult_date,
    min(CASE WHEN c.current_status_key = 7 THEN d.calendar_date END) AS first_showed_date,
    (SELECT min(s.sale_date) FROM sales s
      WHERE s.customer_key = c.customer_key AND s.segment = c.segment) AS first_sale_date
  FROM cons c LEFT JOIN date_detail d ON d.date_id = c.start_date_key
  GROUP BY c.customer_key, c.segment
)
"""

MEMBER_FUNNEL_JOURNEY = _with(", " + _JOURNEY + """
SELECT *, date_diff('day', first_consult_date, first_sale_date) AS days_to_sale FROM journey
""")

DAYS_TO_FIRST_SALE_HISTOGRAM = _with(", " + _JOURNEY + """
SELECT segment, bucket, count(*) AS members FROM (
  SELECT segment, CASE
    WHEN first_sale_date IS NULL THEN 'no_sale'
    WHEN first_consult_date IS NULL THEN 'no_dated_consult'
    WHEN date_diff('day', first_consult_date, first_sale_date) < 0 THEN '<0'
    WHEN date_diff('day', first_consult_date, first_sale_date) = 0 THEN '0'
    WHEN date_diff('day', first_consult_date, first_sale_date) <= 7 THEN '1-7'
    WHEN date_diff('day', first_consult_date, first_sale_date) <= 30 THEN '8-30'
    WHEN date_diff('day', first_consult_date, first_sale_date) <= 90 THEN '31-90'
    ELSE '>90' END AS bucket
  FROM journey) x GROUP BY 1, 2
""")

_FLAGGED = """
ordered AS (
  SELECT *,
    lag(agreement_id) OVER w AS prev_agreement_id, lag(club_key) OVER w AS prev_club_key,
    coalesce(prev_expiry IS NOT NULL
             AND sale_date <= last_day(CAST(prev_expiry AS DATE) + INTERVAL 2 MONTH), false)
      AS is_renewal,
    row_number() OVER w AS pos
  FROM lagged
  WINDOW w AS (PARTITION BY segment, customer_key
    ORDER BY start_date NULLS FIRST, agreement_id NULLS FIRST, club_key NULLS FIRST,
             sale_date_key NULLS FIRST, expiry NULLS FIRST, end_date NULLS FIRST,
             renew_type NULLS FIRST, club_id NULLS FIRST)
)
"""

RENEWAL_CHAINS = _with(", " + _FLAGGED + """
, chained AS (
  SELECT *, sum(CASE WHEN is_renewal THEN 0 ELSE 1 END) OVER (
    PARTITION BY segment, customer_key ORDER BY pos ROWS UNBOUNDED PRECEDING) AS chain
  FROM ordered
)
SELECT segment, customer_key, sum(n) AS sales, sum(r) AS renewal_rows,
       CAST(max(n) AS INT) AS longest_chain
FROM (SELECT segment, customer_key, chain, count(*) AS n,
             sum(CASE WHEN is_renewal THEN 1 ELSE 0 END) AS r
      FROM chained GROUP BY 1, 2, 3) x
GROUP BY 1, 2
""")

SELF_RENEWING_AGREEMENTS = _with(", " + _FLAGGED + """
SELECT segment, customer_key, agreement_id, club_key, prev_club_key, sale_date, prev_expiry
FROM ordered WHERE is_renewal AND prev_agreement_id = agreement_id
""")

UPCOMING_EXPIRATIONS = _with("""
SELECT segment, club_key, date_trunc('month', CAST(expiry AS DATE))::DATE AS expiry_month,
  count(DISTINCT agreement_id) AS agreements, count(DISTINCT customer_key) AS members
FROM sales
WHERE CAST(expiry AS DATE) > DATE '2025-01-10'
  AND CAST(expiry AS DATE) <= DATE '2025-01-10' + INTERVAL 90 DAY
GROUP BY 1, 2, 3
""")

NULL_EXPIRY_SALES = _with("""
, cand AS (
  SELECT DISTINCT s.segment, g.agreement_id, g.sale_date_key, r.customer_key, c.club_id, c.club_key,
    CAST(strptime(CAST(g.start_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS start_date,
    CAST(strptime(CAST(g.end_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS end_date,
    CAST(strptime(CAST(g.sale_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date,
    e.expiry, g.renew_type,
    CASE
      WHEN g.renew_type IS NULL THEN 'renew_type_missing'
      WHEN g.renew_type NOT IN (0, 1, 2) THEN 'renew_type_unknown'
      WHEN g.end_date_key IS NULL AND (g.renew_type IN (0, 1)
           OR (g.renew_type = 2 AND p.last_payment_ts IS NULL)) THEN 'end_date_missing'
      WHEN (g.renew_type = 1 AND g.renewal_cycle IS NULL)
           OR (g.renew_type = 2 AND g.billing_cycle IS NULL) THEN 'cycle_missing'
    END AS reason
  FROM agreement_party r
  JOIN agreement g ON g.agreement_key = r.agreement_key
  JOIN agreement_type ty ON ty.agreement_type_key = g.agreement_type_key
       AND lower(rtrim(ty.agreement_type)) = 'training contract'
  JOIN agreement_status st ON st.agreement_status_key = g.current_status_key
       AND lower(rtrim(st.agreement_type)) = 'training contract'
  JOIN date_detail d ON d.date_id = g.sale_date_key AND d.calendar_date <= DATE '2025-01-10'
  JOIN club c ON c.club_key = r.club_key AND lower(rtrim(c.country)) IN ('usa', 'can')
  JOIN seg s ON s.customer_key = r.customer_key
  JOIN expi e ON e.agreement_key = g.agreement_key
  LEFT JOIN pay p ON p.agreement_id = g.agreement_id
  WHERE r.relationship_value > 0 AND e.expiry IS NULL
)
SELECT segment, reason, count(*) AS sale_rows, count(DISTINCT agreement_id) AS agreements
FROM cand GROUP BY 1, 2
""")

PAYMENT_OUTCOMES = """
SELECT club_key, date_trunc('month', response_ts)::DATE AS month_start,
  lower(rtrim(invoice_type)) AS invoice_type, count(*) AS invoices,
  count(*) FILTER (WHERE invoice_status = 1) AS paid,
  count(*) FILTER (WHERE invoice_status = 0) AS failed,
  count(*) FILTER (WHERE invoice_status IS NULL OR invoice_status NOT IN (0, 1)) AS other,
  coalesce(sum(amount) FILTER (WHERE invoice_status = 1), 0) AS paid_amount
FROM (SELECT DISTINCT * FROM pt_invoice WHERE response_ts IS NOT NULL) x
GROUP BY 1, 2, 3
"""

NO_SHOW_RATE_BY_WEEKDAY = _with("""
SELECT segment, day_of_week, count(*) AS bookings, sum(showed) AS showed,
  sum(showed) / count(*) AS show_rate
FROM (SELECT c.segment, d.day_of_week, c.event_id, c.customer_key,
             max(CASE WHEN c.current_status_key = 7 THEN 1 ELSE 0 END) AS showed
      FROM cons c JOIN date_detail d ON d.date_id = c.start_date_key
      GROUP BY 1, 2, 3, 4) x
GROUP BY 1, 2
""")

SEGMENT_MIX_BY_CLUB = """
SELECT home_club_key, count(*) AS members,
  count(*) FILTER (WHERE is_test_member) AS test,
  count(*) FILTER (WHERE NOT coalesce(is_test_member, false) AND current_type_key <> 5) AS std,
  count(*) FILTER (WHERE NOT coalesce(is_test_member, false) AND current_type_key = 5) AS ppv,
  count(*) FILTER (WHERE NOT coalesce(is_test_member, false) AND current_type_key IS NULL) AS no_type
FROM gym_member GROUP BY 1
"""

CLOSED_CLUB_ACTIVITY = """
SELECT * FROM (
  SELECT c.club_key, c.club_id, c.close_date,
    (SELECT count(DISTINCT a.event_key) FROM appointment a
      WHERE a.club_key = c.club_key AND a.event_type_key = 8
        AND CAST(a.start_ts AS DATE) > c.close_date) AS consultations_after,
    (SELECT count(DISTINCT p.agreement_key) FROM agreement_party p
       JOIN agreement g ON g.agreement_key = p.agreement_key
      WHERE p.club_key = c.club_key
        AND CAST(try_strptime(CAST(g.sale_date_key AS VARCHAR), '%Y%m%d') AS DATE) > c.close_date)
      AS sales_after
  FROM club c WHERE c.close_date IS NOT NULL) x
WHERE consultations_after > 0 OR sales_after > 0
"""

FUNNEL_REVENUE = _with("""
, counted AS (
  SELECT 'same' AS measure, s.agreement_id
  FROM cons c JOIN sales s ON s.segment = c.segment AND s.customer_key = c.customer_key
       AND s.club_id = c.club_id AND s.sale_date_key = c.start_date_key
  JOIN date_detail d ON d.date_id = c.start_date_key
  WHERE c.current_status_key = 7 AND CAST(d.last_day_of_month AS TIMESTAMP) <= c.deleted_at
  UNION
  SELECT 'other', s.agreement_id
  FROM cons c JOIN sales s ON s.segment = c.segment AND s.customer_key = c.customer_key
       AND s.club_id = c.club_id AND s.sale_date_key <> c.start_date_key
  UNION
  SELECT 'renewed', agreement_id FROM lagged
  WHERE sale_date <= last_day(CAST(prev_expiry AS DATE) + INTERVAL 2 MONTH)
),
paid AS (
  SELECT DISTINCT invoice_key, agreement_id, club_key, amount, response_ts FROM pt_invoice
  WHERE invoice_status = 1 AND response_ts IS NOT NULL
)
SELECT club_key, CAST(date_trunc('month', response_ts) AS DATE) AS month_start,
  sum(amount) AS paid_amount,
  coalesce(sum(amount) FILTER (agreement_id IN (SELECT agreement_id FROM counted WHERE measure = 'same')), 0)
    AS same_day_amount,
  coalesce(sum(amount) FILTER (agreement_id IN (SELECT agreement_id FROM counted WHERE measure = 'other')), 0)
    AS other_day_amount,
  coalesce(sum(amount) FILTER (agreement_id IN (SELECT agreement_id FROM counted WHERE measure = 'renewed')), 0)
    AS renewed_amount
FROM paid GROUP BY ALL
""")

TRAINING_RETENTION = _with("""
, cohorts AS (
  SELECT segment, customer_key, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort_month
  FROM sales GROUP BY ALL
),
running AS (
  SELECT DISTINCT s.segment, s.customer_key, m.first_day_of_month
  FROM sales s JOIN date_detail m ON s.start_date <= m.last_day_of_month
       AND CAST(s.expiry AS DATE) >= m.first_day_of_month
)
SELECT c.segment, c.cohort_month, m.month_start, count(*) AS members,
  count(r.customer_key) AS active, count(r.customer_key) / count(*) AS retention
FROM cohorts c
JOIN (SELECT DISTINCT first_day_of_month AS month_start FROM date_detail) m
  ON m.month_start BETWEEN c.cohort_month AND DATE '2024-12-01'
LEFT JOIN running r ON r.segment = c.segment AND r.customer_key = c.customer_key
  AND r.first_day_of_month = m.month_start
GROUP BY ALL
""")

CONSULTATION_RECONCILIATION = _with("""
SELECT a.event_key, a.event_id, a.club_key, d.first_day_of_month AS month_start,
  CASE
    WHEN a.event_key NOT IN (SELECT event_key FROM attendance) THEN 'no_attendee'
    WHEN a.club_key IS NULL OR a.club_key NOT IN (SELECT club_key FROM club) THEN 'no_club'
    WHEN d.date_id IS NULL THEN 'no_day'
    WHEN a.event_key NOT IN (SELECT event_key FROM attendance JOIN seg USING (customer_key)) THEN 'no_member'
    WHEN a.deleted_at < CAST(d.last_day_of_month AS TIMESTAMP) THEN 'deleted'
    WHEN (a.club_key, d.first_day_of_month) NOT IN (SELECT (club_key, month_start) FROM spine) THEN 'not_reported'
    ELSE 'counted'
  END AS outcome
FROM appointment a LEFT JOIN date_detail d ON d.date_id = a.start_date_key
WHERE a.event_type_key = 8
""")

SOURCE_LOAD = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("club", "gym_member", "appointment", "attendance", "agreement",
              "agreement_party", "pt_invoice", "agreement_type", "agreement_status",
              "date_detail", "task_run")
)

RUN_LOG_SUMMARY = """
SELECT task_name, load_status, count(*) AS runs, count(*) FILTER (WHERE end_time IS NULL) AS open_runs,
  min(start_time) AS first_start, max(start_time) AS last_start,
  max(CAST(floor(epoch(end_time - start_time) / 60) AS BIGINT)) AS max_minutes
FROM task_run GROUP BY 1, 2
"""

INVOICE_DEDUP = "SELECT DISTINCT * FROM pt_invoice"

ATTENDANCE_LATEST_STATUS = """
SELECT event_key, customer_key, current_status_key, status_ts, load_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY event_key, customer_key
    ORDER BY load_ts DESC, status_ts DESC, current_status_key DESC NULLS LAST) AS rn
  FROM attendance) x
WHERE rn = 1
"""

DATE_KEY_CHECK = """
SELECT table_name, column_name, date_key, count(*) AS rows,
  coalesce(strftime(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d')
           = CAST(date_key AS VARCHAR), false) AS decodable
FROM (
  SELECT 'appointment' AS table_name, 'start_date_key' AS column_name, start_date_key AS date_key FROM appointment
  UNION ALL SELECT 'agreement', 'sale_date_key', sale_date_key FROM agreement
  UNION ALL SELECT 'agreement', 'start_date_key', start_date_key FROM agreement
  UNION ALL SELECT 'agreement', 'end_date_key', end_date_key FROM agreement) k
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_id FROM date_detail)
GROUP BY 1, 2, 3
"""


def _ref_check(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent, count(*) AS child_rows,
  count(*) FILTER (WHERE {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows,
  count(DISTINCT {ccol}) FILTER (WHERE {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_values
FROM {child} WHERE {ccol} IS NOT NULL"""


REFERENCE_INTEGRITY = " UNION ALL ".join(_ref_check(*r) for r in (
    ("appointment", "club_key", "club", "club_key"),
    ("attendance", "event_key", "appointment", "event_key"),
    ("attendance", "customer_key", "gym_member", "customer_key"),
    ("gym_member", "home_club_key", "club", "club_key"),
    ("agreement", "agreement_type_key", "agreement_type", "agreement_type_key"),
    ("agreement", "current_status_key", "agreement_status", "agreement_status_key"),
    ("agreement_party", "agreement_key", "agreement", "agreement_key"),
    ("agreement_party", "customer_key", "gym_member", "customer_key"),
    ("agreement_party", "club_key", "club", "club_key"),
    ("pt_invoice", "agreement_id", "agreement", "agreement_id"),
    ("pt_invoice", "club_key", "club", "club_key"),
))

TEXT_CODE_VARIANTS = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS column_name, {c} AS raw_value, lower(rtrim({c})) AS normalized, "
    f"count(*) AS rows FROM {t} GROUP BY {c}"
    for t, c in (("club", "country"), ("club", "brand"), ("pt_invoice", "invoice_type"),
                 ("agreement_type", "agreement_type"), ("agreement_status", "agreement_type"))
)

DUPLICATE_ROWS_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys"
    for t, k in (("club", "club_key"), ("gym_member", "customer_key"), ("appointment", "event_key"),
                 ("attendance", "event_key"), ("agreement", "agreement_key"),
                 ("agreement_party", "relationship_key"), ("pt_invoice", "invoice_key"),
                 ("agreement_type", "agreement_type_key"),
                 ("agreement_status", "agreement_status_key"), ("date_detail", "date_id"),
                 ("task_run", "run_key"))
)

EVENT_ID_COLLISIONS = """
SELECT event_id, count(DISTINCT event_key) AS event_keys, count(DISTINCT club_key) AS clubs,
  count(DISTINCT start_date_key) AS day_keys, bool_or(event_type_key = 8) AS consultation
FROM appointment GROUP BY 1 HAVING count(DISTINCT event_key) >= 2
"""

CLUB_ID_VERSIONS = """
SELECT club_id, count(DISTINCT club_key) AS versions, min(club_key) AS first_key,
  max(club_key) AS last_key, count(DISTINCT club_key) FILTER (WHERE close_date IS NULL) AS open_versions
FROM club GROUP BY 1 HAVING count(DISTINCT club_key) >= 2
"""

LATE_ARRIVALS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, date_trunc('month', {ts})::DATE AS month_start, count(*) AS rows,
  count(*) FILTER (WHERE load_ts >= CAST(last_day({ts}) + INTERVAL 10 DAY AS TIMESTAMP)) AS late_rows,
  CAST(max(date_diff('day', CAST({ts} AS DATE), CAST(load_ts AS DATE))) AS INT) AS max_delay_days
FROM {t} WHERE {ts} IS NOT NULL GROUP BY 2"""
    for t, ts in (("appointment", "start_ts"), ("attendance", "status_ts"),
                  ("pt_invoice", "response_ts"))
)

CALENDAR_COMPLETENESS = """
SELECT DISTINCT * FROM (
  SELECT CAST(d AS DATE) AS calendar_date, 'missing' AS issue
  FROM (SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)) AS d
        FROM date_detail) s
  WHERE CAST(d AS DATE) NOT IN (SELECT calendar_date FROM date_detail)
  UNION ALL
  SELECT calendar_date, 'bad_key' FROM date_detail
  WHERE date_id IS DISTINCT FROM CAST(strftime(calendar_date, '%Y%m%d') AS INT)
  UNION ALL
  SELECT calendar_date, 'bad_bounds' FROM date_detail
  WHERE first_day_of_month IS DISTINCT FROM date_trunc('month', calendar_date)::DATE
     OR last_day_of_month IS DISTINCT FROM last_day(calendar_date)
     OR month IS DISTINCT FROM month(calendar_date) OR year IS DISTINCT FROM year(calendar_date)
  UNION ALL
  SELECT calendar_date, 'repeated' FROM date_detail GROUP BY 1 HAVING count(*) > 1) x
"""

ATTENDANCE_DEDUP_STREAM = "SELECT DISTINCT * FROM attendance"

INVOICE_DATES_STREAM = _with("""
SELECT coalesce(c.agreement_id, p.agreement_id) AS agreement_id, c.cancellation_ts, p.last_payment_ts
FROM canc c FULL JOIN pay p ON c.agreement_id IS NOT DISTINCT FROM p.agreement_id
""")

SCHEDULED_SHOWED_STREAM = SCHEDULED_SHOWED
FUNNEL_INCREMENTAL_STREAM = FUNNEL_MEASURES_RECOMPUTE

# Day counts of consultations, without rows that arrived ten days after the day began or later.
LATE_ROW_WATERMARK = """
SELECT p.club_key, CAST(p.start_ts AS DATE) AS day,
       count(DISTINCT p.event_id) AS scheduled,
       count(DISTINCT p.event_id) FILTER (WHERE a.current_status_key = 7) AS showed
FROM attendance a JOIN appointment p USING (event_key)
WHERE p.event_type_key = 8 AND p.club_key IS NOT NULL
  AND greatest(a.load_ts, p.load_ts) < CAST(p.start_ts AS DATE) + INTERVAL 10 DAY
GROUP BY ALL
"""

# Every day of every agreement, counted per member: periods are runs of days with two or more.
OVERLAPPING_AGREEMENTS = _with("""
, days AS (
  SELECT DISTINCT customer_key, agreement_id,
    unnest(generate_series(CAST(start_date AS DATE), CAST(expiry AS DATE), INTERVAL 1 DAY))::DATE AS day
  FROM sales WHERE CAST(start_date AS DATE) <= CAST(expiry AS DATE)
),
busy AS (
  SELECT customer_key, day, day - CAST(row_number() OVER (PARTITION BY customer_key ORDER BY day) AS INT) AS period
  FROM days GROUP BY customer_key, day HAVING count(*) >= 2
),
paid AS (SELECT DISTINCT invoice_key, agreement_id, amount, CAST(response_ts AS DATE) AS day
         FROM pt_invoice WHERE invoice_status = 1),
amounts AS (
  SELECT b.customer_key, b.period, sum(p.amount) AS amount
  FROM busy b JOIN days d USING (customer_key, day) JOIN paid p ON p.agreement_id = d.agreement_id AND p.day = d.day
  GROUP BY ALL
)
SELECT b.customer_key, min(b.day) AS first_day, max(b.day) AS last_day, count(DISTINCT b.day)::INT AS days,
  count(DISTINCT d.agreement_id) AS agreements, CAST(coalesce(any_value(a.amount), 0) AS DECIMAL(28, 2)) AS paid_amount
FROM busy b JOIN days d USING (customer_key, day)
LEFT JOIN amounts a ON a.customer_key = b.customer_key AND a.period = b.period
GROUP BY b.customer_key, b.period
""")

TRAINING_SURVIVAL = _with("""
, terms AS (
  SELECT segment, customer_key, sale_date, CAST(expiry AS DATE) AS ends,
    last_day(CAST(expiry AS DATE) + INTERVAL 2 MONTH) AS until
  FROM sales WHERE expiry IS NOT NULL
),
ended AS (
  SELECT segment, customer_key, min(ends) AS ends, min(until) AS until
  FROM terms t WHERE NOT EXISTS (
    SELECT 1 FROM terms o WHERE o.segment = t.segment AND o.customer_key = t.customer_key
      AND o.sale_date <= t.until AND o.ends > t.ends)
  GROUP BY ALL
),
members AS (
  SELECT segment, until < DATE '2025-01-10' AS lapsed,
    greatest(0, date_diff('month', (SELECT min(sale_date) FROM terms t WHERE t.segment = e.segment
                                    AND t.customer_key = e.customer_key),
      CASE WHEN until < DATE '2025-01-10' THEN ends ELSE least(ends, DATE '2025-01-10') END)) AS months
  FROM ended e
),
every AS (SELECT segment, unnest(generate_series(0, max(months))) AS months FROM members GROUP BY segment),
counted AS (
  SELECT e.segment, e.months, count(*) FILTER (WHERE m.months >= e.months) AS at_risk,
    count(*) FILTER (WHERE m.months = e.months AND lapsed) AS lapsed,
    count(*) FILTER (WHERE m.months = e.months AND NOT lapsed) AS unfinished
  FROM every e JOIN members m USING (segment) GROUP BY ALL
)
SELECT segment, months::INT AS months, at_risk, lapsed, unfinished,
  (SELECT product(1 - o.lapsed / o.at_risk) FROM counted o WHERE o.segment = c.segment AND o.months <= c.months) AS share
FROM counted c
""")

# Shares in cents, cut to whole ones; the largest remainders get the cents left over.
PAYMENT_ALLOCATION = """
WITH total AS (
  SELECT agreement_id, CAST(sum(amount) * 100 AS HUGEINT) AS cents
  FROM (SELECT DISTINCT * FROM pt_invoice WHERE invoice_status = 1) i GROUP BY 1
),
party AS (
  SELECT g.agreement_id, r.relationship_key, r.customer_key, r.club_key, CAST(r.relationship_value * 100 AS HUGEINT) AS part
  FROM agreement_party r JOIN agreement g USING (agreement_key) WHERE r.relationship_value > 0
),
share AS (
  SELECT t.agreement_id, t.cents, p.* EXCLUDE (agreement_id), abs(t.cents) * part // sum(part) OVER w AS cut,
    abs(t.cents) * part % CAST(sum(part) OVER w AS HUGEINT) AS lost
  FROM total t JOIN party p ON p.agreement_id = t.agreement_id WINDOW w AS (PARTITION BY t.agreement_id)
)
SELECT agreement_id, relationship_key, customer_key, club_key, CAST(sign(cents) * (cut + CASE WHEN
    row_number() OVER (PARTITION BY agreement_id ORDER BY lost DESC, relationship_key)
    <= abs(cents) - sum(cut) OVER (PARTITION BY agreement_id) THEN 1 ELSE 0 END) / 100 AS DECIMAL(28, 2)) AS amount
FROM share
UNION ALL
SELECT agreement_id, NULL, NULL, NULL, CAST(cents / 100 AS DECIMAL(28, 2)) FROM total t
WHERE NOT EXISTS (SELECT 1 FROM party p WHERE p.agreement_id = t.agreement_id)
"""

SALE_ATTRIBUTION = _with("""
, sold AS (SELECT customer_key, agreement_id, min(sale_date) AS sale_date FROM sales GROUP BY ALL),
attended AS (
  SELECT DISTINCT c.customer_key, c.event_key, c.club_key, d.calendar_date AS consultation_date, a.start_ts
  FROM cons c JOIN date_detail d ON d.date_id = c.start_date_key JOIN appointment a ON a.event_key = c.event_key
  WHERE c.current_status_key = 7 AND c.deleted_at >= CAST(d.last_day_of_month AS TIMESTAMP)
)
SELECT s.customer_key, s.agreement_id, s.sale_date, a.event_key, a.club_key, a.consultation_date,
  CAST(s.sale_date - a.consultation_date AS INT) AS days_to_sale
FROM sold s LEFT JOIN attended a ON a.customer_key = s.customer_key AND a.consultation_date <= s.sale_date
QUALIFY row_number() OVER (PARTITION BY s.customer_key, s.agreement_id
  ORDER BY a.consultation_date DESC NULLS LAST, a.start_ts DESC, a.event_key) = 1
""")

SALE_RECONCILIATION = _with("""
, fits AS (
  SELECT g.agreement_key, g.agreement_id, g.sale_date_key, d.calendar_date AS sale_day, d.first_day_of_month AS month_start,
    g.agreement_type_key IN (SELECT agreement_type_key FROM agreement_type
                             WHERE lower(rtrim(agreement_type)) = 'training contract')
    AND coalesce(g.current_status_key IN (SELECT agreement_status_key FROM agreement_status
                                 WHERE lower(rtrim(agreement_type)) = 'training contract'), false) AS trains
  FROM agreement g LEFT JOIN date_detail d ON d.date_id = g.sale_date_key
),
judged AS (
  SELECT r.relationship_key, r.agreement_key, r.customer_key, r.club_key, g.agreement_id, g.sale_date_key, g.month_start,
    c.club_id, e.expiry,
    CASE WHEN g.agreement_key IS NULL THEN 'no_agreement'
      WHEN coalesce(r.relationship_value, 0) <= 0 THEN 'no_value'
      WHEN NOT g.trains THEN 'not_training'
      WHEN g.sale_day IS NULL THEN 'no_day'
      WHEN g.sale_day > DATE '2025-01-10' THEN 'future'
      WHEN c.club_key IS NULL OR coalesce(lower(rtrim(c.country)), '') NOT IN ('usa', 'can') THEN 'no_club'
      WHEN s.customer_key IS NULL THEN 'no_member' END AS failed
  FROM agreement_party r LEFT JOIN fits g USING (agreement_key) LEFT JOIN club c ON c.club_key = r.club_key
  LEFT JOIN seg s ON s.customer_key = r.customer_key LEFT JOIN expi e ON e.agreement_key = r.agreement_key
),
met AS (
  SELECT c.customer_key, c.club_id, c.start_date_key, sp.month_start, c.club_key,
    c.current_status_key = 7 AND c.deleted_at >= CAST(d.last_day_of_month AS TIMESTAMP) AS qualifies
  FROM cons c LEFT JOIN date_detail d ON d.date_id = c.start_date_key
  LEFT JOIN spine sp ON sp.club_key = c.club_key AND sp.month_start = d.first_day_of_month
),
flagged AS (
  SELECT j.*, failed IS NULL AND EXISTS (SELECT 1 FROM met m WHERE m.customer_key = j.customer_key AND m.club_id = j.club_id
      AND m.start_date_key = j.sale_date_key AND m.qualifies AND m.month_start IS NOT NULL) AS same_day,
    failed IS NULL AND EXISTS (SELECT 1 FROM met m JOIN spine sp ON sp.club_key = m.club_key
      WHERE m.customer_key = j.customer_key AND m.club_id = j.club_id
      AND m.start_date_key <> j.sale_date_key AND sp.month_start = j.month_start) AS other_day,
    failed IS NULL AND EXISTS (SELECT 1 FROM lagged l JOIN spine sp ON sp.club_key = l.club_key
      WHERE l.customer_key = j.customer_key AND l.club_key = j.club_key AND l.agreement_id = j.agreement_id
      AND l.sale_date_key = j.sale_date_key AND l.expiry IS NOT DISTINCT FROM j.expiry AND sp.month_start = j.month_start
      AND l.sale_date <= last_day(CAST(l.prev_expiry AS DATE) + INTERVAL 2 MONTH)) AS renewed
  FROM judged j
)
SELECT relationship_key, agreement_key, customer_key, club_key, same_day, other_day, renewed,
  coalesce(failed, CASE WHEN same_day OR other_day OR renewed THEN 'counted' ELSE 'not_counted' END) AS outcome
FROM flagged
""")

# Counts everything anew for each number of days, then keeps the days on which a count rose.
SETTLING_CURVE = _with("""
, arrived AS (
  SELECT d.first_day_of_month AS month_start, (s.segment, p.club_key, p.event_id) AS booking, a.current_status_key = 7 AS showed,
    greatest(p.load_ts, a.load_ts) AS load_ts, d.last_day_of_month AS month_end
  FROM appointment p JOIN attendance a USING (event_key) JOIN seg s USING (customer_key) JOIN club c ON c.club_key = p.club_key
  JOIN date_detail d ON d.date_id = p.start_date_key JOIN months m ON m.month_start = d.first_day_of_month
  WHERE p.event_type_key = 8 AND coalesce(p.deleted_at, TIMESTAMP '2999-12-31') >= CAST(d.last_day_of_month AS TIMESTAMP)
),
waits AS (
  SELECT month_start, unnest(generate_series(0, greatest(0, max(date_diff('day', month_end, CAST(load_ts AS DATE))) + 1))) AS wait_days
  FROM arrived GROUP BY 1
),
counted AS (
  SELECT w.month_start, w.wait_days,
    count(DISTINCT booking) FILTER (WHERE load_ts < month_end + to_days(CAST(wait_days AS INT))) AS scheduled,
    count(DISTINCT booking) FILTER (WHERE showed AND load_ts < month_end + to_days(CAST(wait_days AS INT))) AS showed
  FROM waits w JOIN arrived USING (month_start) GROUP BY ALL
)
SELECT month_start, CAST(wait_days AS INT) AS wait_days, scheduled, showed, scheduled / max(scheduled) OVER m AS scheduled_share,
  CASE WHEN max(showed) OVER m > 0 THEN showed / max(showed) OVER m END AS showed_share
FROM counted WINDOW m AS (PARTITION BY month_start)
QUALIFY wait_days = 0 OR scheduled + showed > lag(scheduled + showed) OVER (PARTITION BY month_start ORDER BY wait_days)
""")
