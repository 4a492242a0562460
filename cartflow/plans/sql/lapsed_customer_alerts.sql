-- lapsed_customer_alerts: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), days AS (
    SELECT DISTINCT customer_id, event_date FROM ev WHERE customer_id <> '' AND event_date IS NOT NULL
), gaps AS (
    SELECT *, row_number() OVER w AS n, event_date - lag(event_date) OVER w AS gap, lead(event_date) OVER w AS returned_date
    FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY event_date)
), longest AS (
    SELECT *, max(gap) OVER (PARTITION BY customer_id ORDER BY event_date) AS longest_gap_days FROM gaps
), alerts AS (
    SELECT *, CAST(event_date + CAST(longest_gap_days + 1 AS INTEGER) AS DATE) AS alert_date FROM longest WHERE n >= 3
)
SELECT customer_id, event_date AS last_purchase_date, longest_gap_days, alert_date, returned_date
FROM alerts
WHERE alert_date <= (SELECT max(event_date) FROM ev) AND (returned_date IS NULL OR returned_date >= alert_date)
