SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor,
       run_id, fetch_id, count(*) OVER of_key AS deliveries
FROM deliveries
WINDOW of_key AS (PARTITION BY instrument, timeframe, bar_time)
QUALIFY fetch_order = max(fetch_order) OVER of_key
