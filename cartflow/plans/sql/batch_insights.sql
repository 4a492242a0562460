-- batch_insights: the expected result, stated in DuckDB SQL over the tables as views.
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
    SELECT batch_id, product_category, sum(amt) AS total, count(*) AS n FROM ev GROUP BY batch_id, product_category
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY total DESC NULLS LAST, product_category ASC NULLS LAST) AS rank,
        CAST(total * 100 AS HUGEINT) * 1000 AS num, CAST(sum(total) OVER (PARTITION BY batch_id) * 100 AS HUGEINT) AS den
    FROM cats
), batches AS (
    SELECT batch_id, coalesce(sum(total), 0) AS total, CAST(sum(n) AS BIGINT) AS event_count FROM cats GROUP BY batch_id
), compared AS (
    SELECT b.*, r.product_category AS top, r.num, r.den,
        lag(event_count) OVER w AS before_count, lag(r.product_category) OVER w AS before_top
    FROM batches b JOIN ranked r ON r.batch_id = b.batch_id AND r.rank = 1
    WINDOW w AS (ORDER BY b.batch_id)
), firsts AS (
    SELECT product_category, min(batch_id) AS batch_id FROM cats WHERE product_category IS NOT NULL GROUP BY product_category
), fresh AS (
    SELECT batch_id, list(product_category ORDER BY product_category) AS categories FROM firsts GROUP BY batch_id
)
SELECT c.batch_id, CAST(total AS DOUBLE) AS batch_total, event_count, event_count - before_count AS event_change,
    CAST(sum(total) OVER (ORDER BY c.batch_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running_total, top AS top_category,
    CASE WHEN den <> 0 THEN CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DOUBLE) / 10 END AS top_share_pct,
    CASE WHEN before_count IS NOT NULL THEN top IS DISTINCT FROM before_top END AS category_shift,
    coalesce(f.categories, []) AS new_categories
FROM compared c LEFT JOIN fresh f ON f.batch_id = c.batch_id
