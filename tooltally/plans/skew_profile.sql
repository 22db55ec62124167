WITH counts AS (
    SELECT CAST(COALESCE(((publisher_id % 64) + 64) % 64, -1) AS INTEGER) AS bucket, COUNT(*) AS n
    FROM impressions GROUP BY 1),
buckets AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(64)),
filled AS (
    SELECT b.bucket, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_rows FROM buckets b LEFT JOIN counts c ON b.bucket = c.bucket
    UNION ALL
    SELECT bucket, CAST(n AS BIGINT) FROM counts WHERE bucket = -1)
SELECT bucket, n_rows,
       CAST(100.0 - 100.0 * (SELECT AVG(n_rows) FROM filled WHERE bucket >= 0)
                          / (SELECT MAX(n_rows) FROM filled WHERE bucket >= 0) AS DOUBLE) AS skew_factor
FROM filled
