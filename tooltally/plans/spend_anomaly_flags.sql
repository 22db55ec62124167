WITH daily AS (
    SELECT earning_dt AS cal_dt, program_id, tool_id, SUM(COALESCE(amount, 0)) AS spend
    FROM publisher_earnings WHERE earning_dt BETWEEN DATE '2017-01-01' AND DATE '2018-12-31'
    GROUP BY 1, 2, 3),
pairs AS (SELECT DISTINCT program_id, tool_id FROM daily),
days AS (SELECT CAST(d AS DATE) AS cal_dt FROM generate_series(DATE '2017-01-01', DATE '2018-12-31', INTERVAL 1 DAY) t(d)),
series AS (
    SELECT d.cal_dt, p.program_id, p.tool_id, COALESCE(s.spend, 0) AS spend
    FROM pairs p CROSS JOIN days d
    LEFT JOIN daily s ON s.cal_dt = d.cal_dt AND s.program_id IS NOT DISTINCT FROM p.program_id
     AND s.tool_id IS NOT DISTINCT FROM p.tool_id),
stats AS (
    SELECT *, AVG(CAST(spend AS DOUBLE)) OVER w AS mean_28, STDDEV_POP(CAST(spend AS DOUBLE)) OVER w AS sd_28,
           SUM(spend) OVER w AS s, SUM(spend * spend) OVER w AS q
    FROM series
    WINDOW w AS (PARTITION BY program_id, tool_id ORDER BY cal_dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT cal_dt, program_id, tool_id, CAST(spend AS DECIMAL(38,2)) AS spend, mean_28, sd_28
FROM stats
WHERE cal_dt >= DATE '2017-01-29' AND 28 * q - s * s > 0
  AND (28 * spend - s) * (28 * spend - s) > 9 * (28 * q - s * s)
