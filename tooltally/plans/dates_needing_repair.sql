SELECT impression_dt AS event_dt, 'impressions' AS source_table, CAST(COUNT(*) AS BIGINT) AS n_late_rows
FROM impressions WHERE impression_dt < DATE '2018-06-21' AND load_ts >= TIMESTAMP '2018-06-22 00:00:00'
GROUP BY impression_dt
UNION ALL
SELECT click_dt AS event_dt, 'ad_clicks' AS source_table, CAST(COUNT(*) AS BIGINT) AS n_late_rows
FROM ad_clicks WHERE click_dt < DATE '2018-06-21' AND load_ts >= TIMESTAMP '2018-06-22 00:00:00'
GROUP BY click_dt
UNION ALL
SELECT txn_dt AS event_dt, 'txn_lines' AS source_table, CAST(COUNT(*) AS BIGINT) AS n_late_rows
FROM txn_lines WHERE txn_dt < DATE '2018-06-21' AND load_ts >= TIMESTAMP '2018-06-22 00:00:00'
GROUP BY txn_dt
UNION ALL
SELECT earning_dt AS event_dt, 'publisher_earnings' AS source_table, CAST(COUNT(*) AS BIGINT) AS n_late_rows
FROM publisher_earnings WHERE earning_dt < DATE '2018-06-21' AND load_ts >= TIMESTAMP '2018-06-22 00:00:00'
GROUP BY earning_dt
