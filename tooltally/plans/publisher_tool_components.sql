WITH RECURSIVE edges AS (
    SELECT DISTINCT publisher_id, tool_id FROM ad_clicks
    WHERE click_dt BETWEEN DATE '2018-01-01' AND DATE '2018-12-31' AND reason_code = 0
      AND publisher_id IS NOT NULL AND tool_id IS NOT NULL),
pp AS (
    SELECT DISTINCT a.publisher_id AS p, b.publisher_id AS q FROM edges a JOIN edges b ON a.tool_id = b.tool_id),
reach(p, q) AS (
    SELECT p, q FROM pp
    UNION
    SELECT r.p, pp.q FROM reach r JOIN pp ON r.q = pp.p),
comp AS (SELECT p AS publisher_id, MIN(q) AS component_id FROM reach GROUP BY p),
tools AS (SELECT DISTINCT c.component_id, e.tool_id FROM comp c JOIN edges e ON c.publisher_id = e.publisher_id)
SELECT c.publisher_id, c.component_id,
       CAST((SELECT COUNT(*) FROM comp x WHERE x.component_id = c.component_id) AS BIGINT) AS n_publishers,
       CAST((SELECT COUNT(*) FROM tools t WHERE t.component_id = c.component_id) AS BIGINT) AS n_tools
FROM comp c
