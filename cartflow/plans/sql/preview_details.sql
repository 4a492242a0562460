-- preview_details: the expected result, stated in DuckDB SQL over the tables as views.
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
    SELECT batch_id, event_id, customer_id, product_category, total_amount,
        strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S') AS event_time
    FROM ev
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY event_id ASC NULLS LAST, event_time ASC NULLS LAST,
        total_amount ASC NULLS LAST, customer_id ASC NULLS LAST, product_category ASC NULLS LAST) AS INTEGER) AS rank
    FROM d
)
SELECT batch_id, rank, event_id, customer_id, product_category, total_amount, event_time FROM ranked WHERE rank <= 10
