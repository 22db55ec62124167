SELECT t.txn_id, t.item_id, t.txn_dt, t.program_id, t.publisher_id, t.click_id, t.device_type, t.gmb,
       c.tool_id, CAST(c.click_ts AS DATE) AS click_date, c.publisher_id AS click_publisher_id
FROM txn_lines t
LEFT JOIN (SELECT * FROM ad_clicks WHERE click_dt BETWEEN DATE '2017-06-21' AND DATE '2018-06-29') c
  ON t.click_id = c.click_id
WHERE t.channel_id = 6 AND t.txn_dt BETWEEN DATE '2018-06-21' AND DATE '2018-06-29' AND t.publisher_id <> -999
