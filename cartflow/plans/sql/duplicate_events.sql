-- duplicate_events: the expected result, stated in DuckDB SQL over the tables as views.
SELECT event_id, count(*) AS occurrences, count(DISTINCT batch_id) AS batch_count,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM purchase_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
