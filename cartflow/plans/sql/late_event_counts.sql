-- late_event_counts: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), d AS (
    SELECT event_date, epoch_us(arrived_at) - epoch_us(event_ts) AS delay_us FROM ev WHERE event_ts IS NOT NULL
)
SELECT event_date, count(*) AS row_count,
    count(*) FILTER (WHERE delay_us > 600000000) AS late_count,
    count(*) FILTER (WHERE delay_us < 0) AS ahead_count,
    max(delay_us) / 1000000.0 AS max_delay_seconds
FROM d GROUP BY event_date
