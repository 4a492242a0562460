-- category_share: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), cats AS (
    SELECT product_category, sum(amt) AS total, count(event_id) AS transaction_count
    FROM ev GROUP BY product_category
), shares AS (
    SELECT *, CAST(total * 100 AS HUGEINT) * 1000 AS num,
        CAST(sum(total) OVER () * 100 AS HUGEINT) AS den
    FROM cats
)
SELECT product_category, CAST(total AS DOUBLE) AS category_total, transaction_count,
    CASE WHEN den <> 0 THEN
        CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DOUBLE) / 10
    END AS share_pct
FROM shares
