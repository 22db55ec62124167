SELECT 'impressions' AS table_name, 'impression_dt,program_id,publisher_id,tool_id' AS key_columns,
       CAST((SELECT COUNT(*) FROM impressions) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT impression_dt, program_id, publisher_id, tool_id FROM impressions)) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM impressions WHERE impression_dt IS NULL OR program_id IS NULL OR publisher_id IS NULL OR tool_id IS NULL) AS BIGINT) AS n_null_rows,
       CAST((SELECT COUNT(*) FROM (SELECT impression_dt, program_id, publisher_id, tool_id FROM impressions GROUP BY impression_dt, program_id, publisher_id, tool_id HAVING COUNT(*) > 1)) AS BIGINT) AS n_repeated_keys
UNION ALL
SELECT 'ad_clicks' AS table_name, 'click_dt,program_id,publisher_id,tool_id' AS key_columns,
       CAST((SELECT COUNT(*) FROM ad_clicks) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT click_dt, program_id, publisher_id, tool_id FROM ad_clicks)) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM ad_clicks WHERE click_dt IS NULL OR program_id IS NULL OR publisher_id IS NULL OR tool_id IS NULL) AS BIGINT) AS n_null_rows,
       CAST((SELECT COUNT(*) FROM (SELECT click_dt, program_id, publisher_id, tool_id FROM ad_clicks GROUP BY click_dt, program_id, publisher_id, tool_id HAVING COUNT(*) > 1)) AS BIGINT) AS n_repeated_keys
UNION ALL
SELECT 'ad_clicks' AS table_name, 'click_id' AS key_columns,
       CAST((SELECT COUNT(*) FROM ad_clicks) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT click_id FROM ad_clicks)) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM ad_clicks WHERE click_id IS NULL) AS BIGINT) AS n_null_rows,
       CAST((SELECT COUNT(*) FROM (SELECT click_id FROM ad_clicks GROUP BY click_id HAVING COUNT(*) > 1)) AS BIGINT) AS n_repeated_keys
UNION ALL
SELECT 'txn_lines' AS table_name, 'txn_id,item_id' AS key_columns,
       CAST((SELECT COUNT(*) FROM txn_lines) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT txn_id, item_id FROM txn_lines)) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM txn_lines WHERE txn_id IS NULL OR item_id IS NULL) AS BIGINT) AS n_null_rows,
       CAST((SELECT COUNT(*) FROM (SELECT txn_id, item_id FROM txn_lines GROUP BY txn_id, item_id HAVING COUNT(*) > 1)) AS BIGINT) AS n_repeated_keys
UNION ALL
SELECT 'publisher_earnings' AS table_name, 'earning_dt,program_id,publisher_id,tool_id' AS key_columns,
       CAST((SELECT COUNT(*) FROM publisher_earnings) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT earning_dt, program_id, publisher_id, tool_id FROM publisher_earnings)) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM publisher_earnings WHERE earning_dt IS NULL OR program_id IS NULL OR publisher_id IS NULL OR tool_id IS NULL) AS BIGINT) AS n_null_rows,
       CAST((SELECT COUNT(*) FROM (SELECT earning_dt, program_id, publisher_id, tool_id FROM publisher_earnings GROUP BY earning_dt, program_id, publisher_id, tool_id HAVING COUNT(*) > 1)) AS BIGINT) AS n_repeated_keys
UNION ALL
SELECT 'publishers' AS table_name, 'publisher_id' AS key_columns,
       CAST((SELECT COUNT(*) FROM publishers) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT publisher_id FROM publishers)) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM publishers WHERE publisher_id IS NULL) AS BIGINT) AS n_null_rows,
       CAST((SELECT COUNT(*) FROM (SELECT publisher_id FROM publishers GROUP BY publisher_id HAVING COUNT(*) > 1)) AS BIGINT) AS n_repeated_keys
UNION ALL
SELECT 'business_models' AS table_name, 'publisher_id' AS key_columns,
       CAST((SELECT COUNT(*) FROM business_models) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT publisher_id FROM business_models)) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM business_models WHERE publisher_id IS NULL) AS BIGINT) AS n_null_rows,
       CAST((SELECT COUNT(*) FROM (SELECT publisher_id FROM business_models GROUP BY publisher_id HAVING COUNT(*) > 1)) AS BIGINT) AS n_repeated_keys
UNION ALL
SELECT 'ad_tools' AS table_name, 'tool_id' AS key_columns,
       CAST((SELECT COUNT(*) FROM ad_tools) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT tool_id FROM ad_tools)) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM ad_tools WHERE tool_id IS NULL) AS BIGINT) AS n_null_rows,
       CAST((SELECT COUNT(*) FROM (SELECT tool_id FROM ad_tools GROUP BY tool_id HAVING COUNT(*) > 1)) AS BIGINT) AS n_repeated_keys
