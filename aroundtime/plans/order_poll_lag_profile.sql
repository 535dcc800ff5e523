-- Seconds from each order to its device's next poll, per channel.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time, channel FROM dispatches
), l AS (
  SELECT o.order_id, o.channel,
         epoch_us(min(p.creation_time)) - epoch_us(any_value(o.order_creation_time)) AS lag
  FROM o LEFT JOIN polls p
    ON o.device_id IS NOT DISTINCT FROM p.device_id AND p.creation_time >= o.order_creation_time
  GROUP BY o.order_id, o.channel
), s AS (
  SELECT channel, count(*) AS orders, count(lag) AS followed, count(*) FILTER (WHERE lag <= 180000000) AS within_3m,
         list_sort(list(lag) FILTER (WHERE lag IS NOT NULL)) AS lags
  FROM l GROUP BY channel
)
SELECT channel, orders, followed, within_3m, lags[1] / 1e6 AS min_seconds,
       lags[(50 * followed + 99) // 100] / 1e6 AS p50_seconds,
       lags[(90 * followed + 99) // 100] / 1e6 AS p90_seconds,
       lags[(99 * followed + 99) // 100] / 1e6 AS p99_seconds,
       lags[followed] / 1e6 AS max_seconds
FROM s
