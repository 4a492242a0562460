-- check_amounts: the expected result, stated in DuckDB SQL over the tables as views.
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
)
SELECT event_id, batch_id, quantity, unit_price, discount_percentage, total_amount, expected_total,
    CAST(amt - expected_total AS DECIMAL(18,2)) AS difference
FROM expected
WHERE quantity IS NOT NULL AND (unit_price IS NOT NULL AND NOT isnan(unit_price) AND NOT isinf(unit_price)) AND (discount_percentage IS NOT NULL AND NOT isnan(discount_percentage) AND NOT isinf(discount_percentage))
    AND (total_amount IS NOT NULL AND NOT isnan(total_amount) AND NOT isinf(total_amount)) AND abs(amt - expected_total) > 0.01
