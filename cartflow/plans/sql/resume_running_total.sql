-- resume_running_total: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), latest AS (
    SELECT batch_id, max(written_at) AS written_at FROM prior_ledger GROUP BY batch_id
), kept AS (
    SELECT l.* FROM prior_ledger l JOIN latest USING (batch_id, written_at)
), old AS (
    SELECT batch_id, sum(TRY_CAST(CAST(daily_total AS VARCHAR) AS DECIMAL(18,2))) AS total, sum(transaction_count) AS cnt
    FROM kept GROUP BY batch_id
), new AS (
    SELECT batch_id, coalesce(sum(amt), 0) AS total, count(event_id) AS cnt FROM ev GROUP BY batch_id
), all_batches AS (
    SELECT batch_id, true AS from_ledger, total, cnt FROM old WHERE batch_id NOT IN (SELECT batch_id FROM new)
    UNION ALL
    SELECT batch_id, false AS from_ledger, total, cnt FROM new
)
SELECT batch_id, from_ledger, CAST(total AS DOUBLE) AS batch_total, CAST(cnt AS BIGINT) AS batch_count,
    CAST(sum(total) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running_total
FROM all_batches
