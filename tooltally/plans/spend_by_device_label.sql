SELECT earning_dt AS cal_dt, program_id, publisher_id, tool_id,
       CASE WHEN traffic_source <> 0 THEN 'Mobile' ELSE 'Desktop' END AS device,
       CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(28,2)) AS spend
FROM publisher_earnings
WHERE earning_dt BETWEEN DATE '2018-06-21' AND DATE '2018-06-29'
GROUP BY 1, 2, 3, 4, 5
