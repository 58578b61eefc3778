-- Shared prelude of the reference SQL: segments, consultations and training sales as of
-- 2025-01-10, written in the plain form of the rules.
seg AS (
  SELECT customer_key, CASE WHEN current_type_key = 5 THEN 'ppv' ELSE 'std' END AS segment
  FROM gym_member
  WHERE coalesce(is_test_member, false) <> true AND current_type_key IS NOT NULL
),
cons AS (
  SELECT DISTINCT s.segment, c.club_id, c.club_key, t.customer_key, a.start_date_key,
         a.event_key, a.event_id, t.current_status_key,
         coalesce(a.deleted_at, TIMESTAMP '2999-12-31 00:00:00') AS deleted_at
  FROM appointment a
  JOIN attendance t ON t.event_key = a.event_key
  JOIN seg s ON s.customer_key = t.customer_key
  JOIN club c ON c.club_key = a.club_key
  WHERE a.event_type_key = 8
),
canc AS (
  SELECT agreement_id, min(response_ts) AS cancellation_ts FROM pt_invoice
  WHERE lower(rtrim(invoice_type)) = 'cancellation' GROUP BY agreement_id
),
pay AS (
  SELECT agreement_id, max(response_ts) AS last_payment_ts FROM pt_invoice
  WHERE invoice_status = 1 GROUP BY agreement_id
),
expi AS (
  SELECT g.agreement_key, g.agreement_id,
    CASE
      WHEN c.cancellation_ts IS NOT NULL THEN c.cancellation_ts
      WHEN g.renew_type = 0 THEN CAST(strptime(CAST(g.end_date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
      WHEN g.renew_type = 1 THEN CAST(strptime(CAST(g.end_date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP) + to_days(g.renewal_cycle)
      WHEN g.renew_type = 2 THEN coalesce(p.last_payment_ts, CAST(strptime(CAST(g.end_date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP)) + to_days(g.billing_cycle)
    END AS expiry
  FROM agreement g
  LEFT JOIN canc c ON c.agreement_id = g.agreement_id
  LEFT JOIN pay p ON p.agreement_id = g.agreement_id
),
sales AS (
  SELECT DISTINCT s.segment, g.agreement_id, g.sale_date_key, r.customer_key, c.club_id, c.club_key,
    CAST(strptime(CAST(g.start_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS start_date,
    CAST(strptime(CAST(g.end_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS end_date,
    CAST(strptime(CAST(g.sale_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date,
    e.expiry, g.renew_type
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
  WHERE r.relationship_value > 0
),
lagged AS (
  SELECT *, lag(expiry) OVER (
    PARTITION BY segment, customer_key
    ORDER BY start_date NULLS FIRST, agreement_id NULLS FIRST, club_key NULLS FIRST,
             sale_date_key NULLS FIRST, expiry NULLS FIRST, end_date NULLS FIRST,
             renew_type NULLS FIRST, club_id NULLS FIRST) AS prev_expiry
  FROM sales
),
sched AS (
  SELECT c.segment, c.club_key, d.first_day_of_month AS month_start, d.last_day_of_month AS month_end,
    count(DISTINCT CASE WHEN CAST(d.last_day_of_month AS TIMESTAMP) <= c.deleted_at THEN c.event_id END) AS scheduled,
    count(DISTINCT CASE WHEN CAST(d.last_day_of_month AS TIMESTAMP) <= c.deleted_at
                         AND c.current_status_key = 7 THEN c.event_id END) AS showed
  FROM cons c JOIN date_detail d ON d.date_id = c.start_date_key
  WHERE d.first_day_of_month >= DATE '2019-01-01'
  GROUP BY ALL
),
same AS (
  SELECT c.segment, c.club_key, d.first_day_of_month AS month_start, d.last_day_of_month AS month_end,
    count(DISTINCT CASE WHEN c.current_status_key = 7 AND CAST(d.last_day_of_month AS TIMESTAMP) <= c.deleted_at
                        THEN (s.customer_key, s.agreement_id) END) AS same_day,
    CASE WHEN c.segment = 'std' THEN
      count(DISTINCT CASE WHEN c.current_status_key = 7 AND CAST(d.last_day_of_month AS TIMESTAMP) <= c.deleted_at
                          THEN s.customer_key END) END AS same_day_members
  FROM cons c
  JOIN sales s ON s.segment = c.segment AND s.customer_key = c.customer_key
       AND s.club_id = c.club_id AND s.sale_date_key = c.start_date_key
  JOIN date_detail d ON d.date_id = c.start_date_key
  GROUP BY c.segment, c.club_key, d.first_day_of_month, d.last_day_of_month
),
other AS (
  SELECT c.segment, c.club_key, d.first_day_of_month AS month_start, d.last_day_of_month AS month_end,
    count(DISTINCT (s.customer_key, s.agreement_id)) AS other_day
  FROM cons c
  JOIN sales s ON s.segment = c.segment AND s.customer_key = c.customer_key
       AND s.club_id = c.club_id AND s.sale_date_key <> c.start_date_key
  JOIN date_detail d ON d.date_id = s.sale_date_key
  GROUP BY ALL
),
renew AS (
  SELECT l.segment, l.club_key, d.first_day_of_month AS month_start, d.last_day_of_month AS month_end,
    count(DISTINCT l.agreement_id) AS renewed
  FROM lagged l JOIN date_detail d ON d.date_id = l.sale_date_key
  WHERE l.prev_expiry IS NOT NULL
    AND l.sale_date <= last_day(CAST(l.prev_expiry AS DATE) + INTERVAL 2 MONTH)
  GROUP BY ALL
),
months AS (
  SELECT DISTINCT first_day_of_month AS month_start, last_day_of_month AS month_end
  FROM date_detail
  WHERE first_day_of_month >= DATE '2019-01-01' AND first_day_of_month <= DATE '2025-01-10'
    AND date_diff('day', last_day_of_month, DATE '2025-01-10') >= 10
),
spine AS (
  SELECT DISTINCT c.club_key, c.club_id AS club_number, m.month_start, m.month_end
  FROM club c CROSS JOIN months m
  WHERE (lower(rtrim(c.country)) = 'cym' OR c.is_domestic = true)
    AND lower(rtrim(c.brand)) = 'main' AND c.is_test_club = false
    AND m.month_start <= coalesce(c.close_date, DATE '2025-01-10')
),
recompute AS (
  SELECT sp.club_key, sp.club_number, sp.month_start, sp.month_end,
    coalesce(a.scheduled, 0)::INT AS scheduled, coalesce(a.showed, 0)::INT AS showed,
    coalesce(o.other_day, 0)::INT AS other_day, coalesce(s.same_day, 0)::INT AS same_day,
    coalesce(s.same_day_members, 0)::INT AS same_day_members, coalesce(r.renewed, 0)::INT AS renewed,
    (coalesce(s.same_day, 0) + coalesce(o.other_day, 0) + coalesce(r.renewed, 0))::INT AS total,
    coalesce(a2.scheduled, 0)::INT AS scheduled_ppv, coalesce(a2.showed, 0)::INT AS showed_ppv,
    coalesce(o2.other_day, 0)::INT AS other_day_ppv, coalesce(s2.same_day, 0)::INT AS same_day_ppv,
    coalesce(r2.renewed, 0)::INT AS renewed_ppv,
    (coalesce(s2.same_day, 0) + coalesce(o2.other_day, 0) + coalesce(r2.renewed, 0))::INT AS total_ppv
  FROM spine sp
  LEFT JOIN sched a ON a.segment = 'std' AND a.club_key = sp.club_key AND a.month_start = sp.month_start
  LEFT JOIN sched a2 ON a2.segment = 'ppv' AND a2.club_key = sp.club_key AND a2.month_start = sp.month_start
  LEFT JOIN same s ON s.segment = 'std' AND s.club_key = sp.club_key AND s.month_start = sp.month_start
  LEFT JOIN same s2 ON s2.segment = 'ppv' AND s2.club_key = sp.club_key AND s2.month_start = sp.month_start
  LEFT JOIN other o ON o.segment = 'std' AND o.club_key = sp.club_key AND o.month_start = sp.month_start
  LEFT JOIN other o2 ON o2.segment = 'ppv' AND o2.club_key = sp.club_key AND o2.month_start = sp.month_start
  LEFT JOIN renew r ON r.segment = 'std' AND r.club_key = sp.club_key AND r.month_start = sp.month_start
  LEFT JOIN renew r2 ON r2.segment = 'ppv' AND r2.club_key = sp.club_key AND r2.month_start = sp.month_start
)
