-- Distinct request names.
SELECT DISTINCT request_name FROM determinands WHERE request_name IS NOT NULL
