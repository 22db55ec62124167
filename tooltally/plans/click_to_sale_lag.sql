WITH lines AS (
    SELECT * FROM txn_lines
    WHERE channel_id = 6 AND txn_dt BETWEEN DATE '2018-01-01' AND DATE '2018-06-29' AND publisher_id <> -999),
clicks AS (SELECT * FROM ad_clicks WHERE click_dt BETWEEN DATE '2017-01-01' AND DATE '2018-06-29')
SELECT l.program_id, CAST(date_diff('day', CAST(c.click_ts AS DATE), l.txn_dt) AS INTEGER) AS lag_days,
       CAST(COUNT(*) AS BIGINT) AS n_pairs
FROM lines l JOIN clicks c ON l.click_id = c.click_id
GROUP BY 1, 2
