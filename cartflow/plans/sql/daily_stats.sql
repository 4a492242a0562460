-- daily_stats: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
)
SELECT current_timestamp AS "timestamp", event_date,
    CAST(sum(amt) AS DOUBLE) AS daily_total,
    count(event_id) AS transaction_count,
    CAST(sum(amt) AS DOUBLE) / count(amt) AS avg_transaction_amount,
    CAST(max(amt) AS DOUBLE) AS max_transaction_amount,
    CAST(min(amt) AS DOUBLE) AS min_transaction_amount
FROM ev GROUP BY event_date
