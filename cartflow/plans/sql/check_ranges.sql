-- check_ranges: the expected result, stated in DuckDB SQL over the tables as views.
SELECT event_id, batch_id, quantity, unit_price, total_amount, currency, discount_percentage,
    list_filter([
        CASE WHEN quantity <= 0 THEN 'quantity' END,
        CASE WHEN (unit_price IS NOT NULL AND NOT isnan(unit_price) AND NOT isinf(unit_price)) AND unit_price <= 0 THEN 'unit_price' END,
        CASE WHEN (total_amount IS NOT NULL AND NOT isnan(total_amount) AND NOT isinf(total_amount)) AND total_amount <= 0 THEN 'total_amount' END,
        CASE WHEN currency <> 'USD' THEN 'currency' END,
        CASE WHEN (discount_percentage IS NOT NULL AND NOT isnan(discount_percentage) AND NOT isinf(discount_percentage)) AND (discount_percentage < 0 OR discount_percentage > 25) THEN 'discount_percentage' END
    ], lambda x: x IS NOT NULL) AS failed_checks
FROM purchase_events
WHERE len(list_filter([
        CASE WHEN quantity <= 0 THEN 'quantity' END,
        CASE WHEN (unit_price IS NOT NULL AND NOT isnan(unit_price) AND NOT isinf(unit_price)) AND unit_price <= 0 THEN 'unit_price' END,
        CASE WHEN (total_amount IS NOT NULL AND NOT isnan(total_amount) AND NOT isinf(total_amount)) AND total_amount <= 0 THEN 'total_amount' END,
        CASE WHEN currency <> 'USD' THEN 'currency' END,
        CASE WHEN (discount_percentage IS NOT NULL AND NOT isnan(discount_percentage) AND NOT isinf(discount_percentage)) AND (discount_percentage < 0 OR discount_percentage > 25) THEN 'discount_percentage' END
    ], lambda x: x IS NOT NULL)) > 0
