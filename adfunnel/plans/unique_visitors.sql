-- Distinct visitor names per page.
SELECT id, count(DISTINCT name) AS uv FROM visit_log WHERE id IS NOT NULL GROUP BY id
