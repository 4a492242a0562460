-- customer_retention: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), bought AS (
    SELECT DISTINCT customer_id, event_date FROM ev WHERE event_date IS NOT NULL AND customer_id <> ''
), first AS (
    SELECT customer_id, min(event_date) AS cohort_date FROM bought GROUP BY 1
), size AS (
    SELECT cohort_date, count(*) AS cohort_size FROM first GROUP BY 1
)
SELECT f.cohort_date, CAST((b.event_date - f.cohort_date) // 7 AS INTEGER) AS weeks_after, count(DISTINCT b.customer_id) AS active_customers,
    any_value(cohort_size) AS cohort_size, count(DISTINCT b.customer_id) / CAST(any_value(cohort_size) AS DOUBLE) AS retention
FROM bought b JOIN first f USING (customer_id) JOIN size s ON s.cohort_date = f.cohort_date GROUP BY 1, 2
