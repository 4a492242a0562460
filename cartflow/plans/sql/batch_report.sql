-- batch_report: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), cells AS (
    SELECT batch_id, event_date, sum(amt) AS total, count(event_id) AS transaction_count
    FROM ev GROUP BY batch_id, event_date
), batches AS (
    SELECT batch_id, sum(coalesce(total, 0)) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS running
    FROM (SELECT batch_id, sum(total) AS total FROM cells GROUP BY batch_id)
)
SELECT c.batch_id, c.event_date, CAST(c.total AS DOUBLE) AS daily_total, c.transaction_count,
    CAST(b.running AS DOUBLE) AS running_total, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
FROM cells c JOIN batches b USING (batch_id)
