WITH lk AS (
    SELECT click_id, tool_id FROM ad_clicks WHERE click_dt BETWEEN DATE '2017-06-21' AND DATE '2018-06-29')
SELECT t.txn_dt AS cal_dt, t.program_id, t.publisher_id, c.tool_id,
       CAST(SUM(CASE WHEN t.buyer_type IN (1, 2) THEN COALESCE(t.incr_factor, 0) ELSE 0 END) AS DECIMAL(19,4)) AS inorb
FROM txn_lines t LEFT JOIN lk c ON t.click_id = c.click_id
WHERE t.channel_id = 6 AND t.txn_dt BETWEEN DATE '2018-06-21' AND DATE '2018-06-29' AND t.publisher_id <> -999
GROUP BY 1, 2, 3, 4
