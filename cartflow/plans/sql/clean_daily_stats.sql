-- clean_daily_stats: the expected result, stated in DuckDB SQL over the tables as views.
WITH parsed AS (
    SELECT *,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
        END AS event_ts
    FROM purchase_events
), ev AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM parsed
), expected AS (
    SELECT *, CASE WHEN quantity IS NOT NULL
        AND TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) IS NOT NULL
        AND TRY_CAST(CAST(discount_percentage AS VARCHAR) AS DECIMAL(18,2)) IS NOT NULL
    THEN CAST(CAST(sign((CAST(quantity AS HUGEINT)
        * CAST(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) * 100 AS HUGEINT)
        * (10000 - CAST(TRY_CAST(CAST(discount_percentage AS VARCHAR) AS DECIMAL(18,2)) * 100 AS HUGEINT)))) * ((2 * abs((CAST(quantity AS HUGEINT)
        * CAST(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) * 100 AS HUGEINT)
        * (10000 - CAST(TRY_CAST(CAST(discount_percentage AS VARCHAR) AS DECIMAL(18,2)) * 100 AS HUGEINT)))) + 10000) // 20000) AS DECIMAL(20,0))
        * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
    END AS expected_total
    FROM ev
), repeated AS (
    SELECT event_id AS repeated_id FROM purchase_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
), checked AS (
    SELECT e.*, list_filter([
        CASE WHEN len(list_filter([
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN product_category IS NULL THEN 'product_category' END,
        CASE WHEN quantity IS NULL THEN 'quantity' END,
        CASE WHEN unit_price IS NULL THEN 'unit_price' END,
        CASE WHEN total_amount IS NULL THEN 'total_amount' END,
        CASE WHEN currency IS NULL THEN 'currency' END
    ], lambda x: x IS NOT NULL)) > 0 THEN 'missing_field' END,
        CASE WHEN (unit_price IS NOT NULL AND NOT (unit_price IS NOT NULL AND NOT isnan(unit_price) AND NOT isinf(unit_price)))
              OR (total_amount IS NOT NULL AND NOT (total_amount IS NOT NULL AND NOT isnan(total_amount) AND NOT isinf(total_amount))) THEN 'bad_number' END,
        CASE WHEN amt IS NOT NULL AND expected_total IS NOT NULL AND abs(amt - expected_total) > 0.01 THEN 'amount_mismatch' END,
        CASE WHEN r.repeated_id IS NOT NULL THEN 'duplicate_id' END,
        CASE WHEN len(list_filter([
        CASE WHEN quantity <= 0 THEN 'quantity' END,
        CASE WHEN (unit_price IS NOT NULL AND NOT isnan(unit_price) AND NOT isinf(unit_price)) AND unit_price <= 0 THEN 'unit_price' END,
        CASE WHEN (total_amount IS NOT NULL AND NOT isnan(total_amount) AND NOT isinf(total_amount)) AND total_amount <= 0 THEN 'total_amount' END,
        CASE WHEN currency <> 'USD' THEN 'currency' END,
        CASE WHEN (discount_percentage IS NOT NULL AND NOT isnan(discount_percentage) AND NOT isinf(discount_percentage)) AND (discount_percentage < 0 OR discount_percentage > 25) THEN 'discount_percentage' END
    ], lambda x: x IS NOT NULL)) > 0 THEN 'out_of_range' END,
        CASE WHEN "timestamp" IS NOT NULL AND event_ts IS NULL THEN 'bad_timestamp' END
    ], lambda x: x IS NOT NULL) AS violations
    FROM expected e LEFT JOIN repeated r ON e.event_id = r.repeated_id
), kept AS (
    SELECT * FROM checked WHERE len(violations) = 0 OR violations = ['duplicate_id']
), once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, batch_id) AS pos FROM kept)
    WHERE pos = 1
)
SELECT event_date, CAST(sum(amt) AS DOUBLE) AS daily_total, count(*) AS transaction_count,
    CAST(sum(amt) AS DOUBLE) / count(amt) AS avg_transaction_amount,
    CAST(max(amt) AS DOUBLE) AS max_transaction_amount, CAST(min(amt) AS DOUBLE) AS min_transaction_amount
FROM once GROUP BY event_date
