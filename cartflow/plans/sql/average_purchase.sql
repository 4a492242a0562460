-- average_purchase: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), sums AS (
    SELECT coalesce(sum(amt), 0) AS total, count(*) AS event_count FROM ev 
)
SELECT CAST(total AS DOUBLE) AS total_amount_sum, event_count,
    CASE WHEN event_count > 0 THEN
        CAST(sign(total) * ((2 * abs(CAST(total * 100 AS HUGEINT)) + event_count) // (2 * event_count)) AS DOUBLE) / 100
    END AS average_amount
FROM sums
