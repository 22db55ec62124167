WITH multi AS (
    SELECT click_id, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT tool_id) AS BIGINT) AS n_tools
    FROM ad_clicks GROUP BY click_id HAVING COUNT(*) > 1),
variants AS (
    SELECT click_id, COUNT(*) AS n_variants FROM (SELECT DISTINCT * FROM ad_clicks) GROUP BY click_id),
sales AS (SELECT click_id, COUNT(*) AS n FROM txn_lines WHERE channel_id = 6 GROUP BY click_id)
SELECT m.click_id, m.n_rows, m.n_tools, v.n_variants = 1 AS exact_repeat,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS n_sales_lines
FROM multi m JOIN variants v ON m.click_id = v.click_id LEFT JOIN sales s ON m.click_id = s.click_id
