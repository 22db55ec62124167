SELECT k.week_end_dt, c.publisher_id, CAST(COUNT(*) AS BIGINT) AS n_clicks,
       CAST(SUM(CASE WHEN c.reason_code <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_invalid,
       CAST(SUM(CASE WHEN c.reason_code <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS invalid_rate
FROM ad_clicks c JOIN retail_calendar k ON c.click_dt = k.cal_dt
WHERE c.click_dt BETWEEN DATE '2018-01-01' AND DATE '2018-12-31'
GROUP BY 1, 2
