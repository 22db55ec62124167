SELECT 'impressions' AS source_table, CAST(date_diff('day', impression_dt, CAST(load_ts AS DATE)) AS INTEGER) AS lag_days,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM impressions) AS share
FROM impressions GROUP BY 2
UNION ALL
SELECT 'ad_clicks' AS source_table, CAST(date_diff('day', click_dt, CAST(load_ts AS DATE)) AS INTEGER) AS lag_days,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM ad_clicks) AS share
FROM ad_clicks GROUP BY 2
UNION ALL
SELECT 'txn_lines' AS source_table, CAST(date_diff('day', txn_dt, CAST(load_ts AS DATE)) AS INTEGER) AS lag_days,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM txn_lines) AS share
FROM txn_lines GROUP BY 2
UNION ALL
SELECT 'publisher_earnings' AS source_table, CAST(date_diff('day', earning_dt, CAST(load_ts AS DATE)) AS INTEGER) AS lag_days,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM publisher_earnings) AS share
FROM publisher_earnings GROUP BY 2
