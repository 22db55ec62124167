SELECT traffic_source, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM publisher_earnings
WHERE earning_dt BETWEEN DATE '2018-03-16' AND DATE '2018-07-01' AND traffic_source <> 0
GROUP BY traffic_source
