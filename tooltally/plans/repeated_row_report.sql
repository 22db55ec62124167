SELECT 'impressions' AS source_table, impression_dt AS event_dt, CAST(SUM(n) AS BIGINT) AS n_rows,
       CAST(SUM(n - 1) AS BIGINT) AS n_extra_copies
FROM (SELECT *, COUNT(*) AS n FROM impressions GROUP BY ALL) g
GROUP BY impression_dt HAVING SUM(n - 1) > 0
UNION ALL
SELECT 'ad_clicks' AS source_table, click_dt AS event_dt, CAST(SUM(n) AS BIGINT) AS n_rows,
       CAST(SUM(n - 1) AS BIGINT) AS n_extra_copies
FROM (SELECT *, COUNT(*) AS n FROM ad_clicks GROUP BY ALL) g
GROUP BY click_dt HAVING SUM(n - 1) > 0
UNION ALL
SELECT 'txn_lines' AS source_table, txn_dt AS event_dt, CAST(SUM(n) AS BIGINT) AS n_rows,
       CAST(SUM(n - 1) AS BIGINT) AS n_extra_copies
FROM (SELECT *, COUNT(*) AS n FROM txn_lines GROUP BY ALL) g
GROUP BY txn_dt HAVING SUM(n - 1) > 0
UNION ALL
SELECT 'publisher_earnings' AS source_table, earning_dt AS event_dt, CAST(SUM(n) AS BIGINT) AS n_rows,
       CAST(SUM(n - 1) AS BIGINT) AS n_extra_copies
FROM (SELECT *, COUNT(*) AS n FROM publisher_earnings GROUP BY ALL) g
GROUP BY earning_dt HAVING SUM(n - 1) > 0
