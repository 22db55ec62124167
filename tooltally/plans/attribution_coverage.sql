WITH lines AS (
    SELECT * FROM txn_lines
    WHERE channel_id = 6 AND txn_dt BETWEEN DATE '2018-01-01' AND DATE '2018-06-29' AND publisher_id <> -999),
clicks AS (SELECT * FROM ad_clicks WHERE click_dt BETWEEN DATE '2017-01-01' AND DATE '2018-06-29'),
flagged AS (
    SELECT l.*, EXISTS (SELECT 1 FROM clicks c WHERE c.click_id = l.click_id AND c.tool_id IS NOT NULL) AS ok
    FROM lines l)
SELECT txn_dt, program_id, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(SUM(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS n_attributed,
       CAST(SUM(CASE WHEN ok THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS share_attributed,
       CAST(SUM(CASE WHEN dup_flag = 0 THEN COALESCE(gmb, 0) ELSE 0 END) AS DECIMAL(28,2)) AS gmb_total,
       CAST(SUM(CASE WHEN dup_flag = 0 AND ok THEN COALESCE(gmb, 0) ELSE 0 END) AS DECIMAL(28,2)) AS gmb_attributed
FROM flagged GROUP BY txn_dt, program_id
