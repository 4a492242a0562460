-- top_customers: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), spend AS (
    SELECT event_date, customer_id, coalesce(sum(amt), 0) AS total, count(*) AS purchase_count
    FROM ev WHERE event_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY event_date, customer_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY total DESC, customer_id ASC) AS INTEGER) AS rank FROM spend
)
SELECT event_date, rank, customer_id, CAST(total AS DOUBLE) AS customer_total, purchase_count FROM ranked WHERE rank <= 10
