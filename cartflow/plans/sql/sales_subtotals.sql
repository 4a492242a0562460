-- sales_subtotals: the expected result, stated in DuckDB SQL over the tables as views.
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
SELECT coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(event_date) = 0 THEN 'event_date' END,
        CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
        CASE WHEN grouping(order_source) = 0 THEN 'order_source' END), ''), 'all') AS level,
    event_date, product_category, order_source, CAST(sum(amt) AS DOUBLE) AS total, count(event_id) AS transaction_count
FROM ev GROUP BY CUBE (event_date, product_category, order_source)
