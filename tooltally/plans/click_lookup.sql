SELECT CAST(click_ts AS DATE) AS click_dt, click_id, program_id, tool_id, publisher_id
FROM ad_clicks
WHERE click_dt BETWEEN DATE '2017-06-21' AND DATE '2018-06-29'
