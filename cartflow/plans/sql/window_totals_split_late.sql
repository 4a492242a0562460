-- window_totals_split_late: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), batches AS (
    SELECT batch_id, max(event_ts) AS latest FROM ev WHERE event_ts IS NOT NULL GROUP BY 1
), seen AS (
    SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM batches
), flagged AS (
    SELECT ev.*, date_trunc('minute', event_ts) AS w, coalesce(seen >= date_trunc('minute', event_ts) + INTERVAL 11 MINUTE, false) AS late
    FROM ev LEFT JOIN seen USING (batch_id) WHERE event_ts IS NOT NULL
)
SELECT w AS window_start, w + INTERVAL 1 MINUTE AS window_end,
    CAST(coalesce(sum(amt) FILTER (NOT late), 0) AS DOUBLE) AS on_time_total, count(event_id) FILTER (NOT late) AS on_time_count,
    CAST(coalesce(sum(amt) FILTER (late), 0) AS DOUBLE) AS late_total, count(event_id) FILTER (late) AS late_count
FROM flagged GROUP BY w
