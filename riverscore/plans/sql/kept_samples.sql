-- Wide samples whose sample_id is not on the exclusion list (NULL ids stay).
SELECT w.*
FROM samples_wide w
WHERE NOT EXISTS (SELECT 1 FROM sample_exclusions e WHERE e.sample_id = w.sample_id)
