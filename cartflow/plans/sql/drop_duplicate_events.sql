-- drop_duplicate_events: the expected result, stated in DuckDB SQL over the tables as views.
SELECT event_id, "timestamp", customer_id, customer_segment, product_id, product_category, product_name,
    quantity, unit_price, total_amount, currency, payment_method, order_source, location,
    discount_percentage, is_new_customer, device_type, batch_id, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, batch_id) AS pos
    FROM purchase_events WHERE event_id IS NOT NULL
) WHERE pos = 1
UNION ALL
SELECT event_id, "timestamp", customer_id, customer_segment, product_id, product_category, product_name,
    quantity, unit_price, total_amount, currency, payment_method, order_source, location,
    discount_percentage, is_new_customer, device_type, batch_id, arrived_at FROM purchase_events WHERE event_id IS NULL
