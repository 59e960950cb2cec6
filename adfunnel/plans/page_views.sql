-- Visits carrying a visitor name, per page.
SELECT id, count(name) AS pv FROM visit_log WHERE id IS NOT NULL GROUP BY id
