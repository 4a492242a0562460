-- running_total_text: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), b AS (
    SELECT batch_id, coalesce(sum(amt), 0) AS total FROM ev GROUP BY batch_id
), r AS (
    SELECT batch_id, sum(total) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS running FROM b
)
SELECT batch_id, CAST(running AS DOUBLE) AS running_total,
    '$' || CASE WHEN running < 0 THEN '-' ELSE '' END || format('{:,.2f}', abs(CAST(running AS DOUBLE))) AS running_total_text
FROM r
