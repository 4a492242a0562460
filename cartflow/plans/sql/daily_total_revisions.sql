-- daily_total_revisions: the expected result, stated in DuckDB SQL over the tables as views.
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
    SELECT event_date, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, count(*) AS row_count, coalesce(sum(amt), 0) AS added
    FROM ev WHERE event_date IS NOT NULL GROUP BY 1, 2
), s AS (
    SELECT *, sum(added) OVER (PARTITION BY event_date ORDER BY arrival_date) AS so_far, sum(added) OVER (PARTITION BY event_date) AS whole FROM cells
)
SELECT event_date, arrival_date, row_count, CAST(added AS DOUBLE) AS added_total, CAST(so_far AS DOUBLE) AS total_so_far,
    CASE WHEN whole <> 0 THEN CAST(so_far AS DOUBLE) / CAST(whole AS DOUBLE) END AS complete_share
FROM s
