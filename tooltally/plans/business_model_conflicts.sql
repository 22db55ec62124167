SELECT publisher_id, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT bm) + MAX(CASE WHEN bm IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_bm,
       CAST(COUNT(DISTINCT upper(trim(bm))) + MAX(CASE WHEN bm IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_bm_clean,
       COUNT(DISTINCT (COALESCE(bm, chr(0)) || chr(1) || COALESCE(sub_bm, chr(0)) || chr(1)
             || CAST(bm IS NULL AS VARCHAR) || CAST(sub_bm IS NULL AS VARCHAR))) = 1 AS identical
FROM business_models GROUP BY publisher_id HAVING COUNT(*) > 1
