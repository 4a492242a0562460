-- check_required: the expected result, stated in DuckDB SQL over the tables as views.
SELECT *, list_filter([
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN product_category IS NULL THEN 'product_category' END,
        CASE WHEN quantity IS NULL THEN 'quantity' END,
        CASE WHEN unit_price IS NULL THEN 'unit_price' END,
        CASE WHEN total_amount IS NULL THEN 'total_amount' END,
        CASE WHEN currency IS NULL THEN 'currency' END
    ], lambda x: x IS NOT NULL) AS missing_fields
FROM purchase_events
WHERE len(list_filter([
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN product_category IS NULL THEN 'product_category' END,
        CASE WHEN quantity IS NULL THEN 'quantity' END,
        CASE WHEN unit_price IS NULL THEN 'unit_price' END,
        CASE WHEN total_amount IS NULL THEN 'total_amount' END,
        CASE WHEN currency IS NULL THEN 'currency' END
    ], lambda x: x IS NOT NULL)) > 0
