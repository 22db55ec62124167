SELECT 'impressions' AS source_table, 'tool_id' AS key_column, CAST(f.tool_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM impressions f
WHERE f.tool_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ad_tools d WHERE d.tool_id = f.tool_id)
GROUP BY f.tool_id
UNION ALL
SELECT 'impressions' AS source_table, 'publisher_id' AS key_column, CAST(f.publisher_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM impressions f
WHERE f.publisher_id IS NOT NULL AND f.publisher_id <> -999 AND NOT EXISTS (SELECT 1 FROM publishers d WHERE d.publisher_id = f.publisher_id)
GROUP BY f.publisher_id
UNION ALL
SELECT 'impressions' AS source_table, 'program_id' AS key_column, CAST(f.program_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM impressions f
WHERE f.program_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM programs d WHERE d.program_id = f.program_id)
GROUP BY f.program_id
UNION ALL
SELECT 'ad_clicks' AS source_table, 'tool_id' AS key_column, CAST(f.tool_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM ad_clicks f
WHERE f.tool_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ad_tools d WHERE d.tool_id = f.tool_id)
GROUP BY f.tool_id
UNION ALL
SELECT 'ad_clicks' AS source_table, 'publisher_id' AS key_column, CAST(f.publisher_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM ad_clicks f
WHERE f.publisher_id IS NOT NULL AND f.publisher_id <> -999 AND NOT EXISTS (SELECT 1 FROM publishers d WHERE d.publisher_id = f.publisher_id)
GROUP BY f.publisher_id
UNION ALL
SELECT 'ad_clicks' AS source_table, 'program_id' AS key_column, CAST(f.program_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM ad_clicks f
WHERE f.program_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM programs d WHERE d.program_id = f.program_id)
GROUP BY f.program_id
UNION ALL
SELECT 'txn_lines' AS source_table, 'publisher_id' AS key_column, CAST(f.publisher_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM txn_lines f
WHERE f.publisher_id IS NOT NULL AND f.publisher_id <> -999 AND NOT EXISTS (SELECT 1 FROM publishers d WHERE d.publisher_id = f.publisher_id)
GROUP BY f.publisher_id
UNION ALL
SELECT 'txn_lines' AS source_table, 'program_id' AS key_column, CAST(f.program_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM txn_lines f
WHERE f.program_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM programs d WHERE d.program_id = f.program_id)
GROUP BY f.program_id
UNION ALL
SELECT 'publisher_earnings' AS source_table, 'tool_id' AS key_column, CAST(f.tool_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM publisher_earnings f
WHERE f.tool_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ad_tools d WHERE d.tool_id = f.tool_id)
GROUP BY f.tool_id
UNION ALL
SELECT 'publisher_earnings' AS source_table, 'publisher_id' AS key_column, CAST(f.publisher_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM publisher_earnings f
WHERE f.publisher_id IS NOT NULL AND f.publisher_id <> -999 AND NOT EXISTS (SELECT 1 FROM publishers d WHERE d.publisher_id = f.publisher_id)
GROUP BY f.publisher_id
UNION ALL
SELECT 'publisher_earnings' AS source_table, 'program_id' AS key_column, CAST(f.program_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM publisher_earnings f
WHERE f.program_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM programs d WHERE d.program_id = f.program_id)
GROUP BY f.program_id
UNION ALL
SELECT 'ad_tools' AS source_table, 'category_id' AS key_column, CAST(f.category_id AS VARCHAR) AS key_value,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM ad_tools f
WHERE f.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tool_categories d WHERE d.category_id = f.category_id)
GROUP BY f.category_id
