-- with_processing_time: the expected result, stated in DuckDB SQL over the tables as views.
SELECT event_id, "timestamp", customer_id, customer_segment, product_id, product_category, product_name,
    quantity, unit_price, total_amount, currency, payment_method, order_source, location,
    discount_percentage, is_new_customer, device_type, batch_id, arrived_at, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at FROM purchase_events
