-- check_price_bands: the expected result, stated in DuckDB SQL over the tables as views.
SELECT e.event_id, e.batch_id, e.product_category, e.unit_price, b.min_price, b.max_price
FROM purchase_events e JOIN price_bands b ON e.product_category = b.category
WHERE (e.unit_price IS NOT NULL AND NOT isnan(e.unit_price) AND NOT isinf(e.unit_price)) AND (e.unit_price < b.min_price OR e.unit_price > b.max_price)
