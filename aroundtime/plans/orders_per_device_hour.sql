-- Orders per device and hour.
SELECT device_id, date_trunc('hour', order_creation_time) AS hour, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       min(order_creation_time) AS first_order_at, max(order_creation_time) AS last_order_at
FROM dispatches WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
GROUP BY 1, 2
