-- The fate of every delivered row, judged row by row.
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY site, time, measurement, project, sample_id, received_at) AS copy,
        max(received_at) OVER (PARTITION BY site, time, measurement, project, sample_id) AS newest
    FROM observations
)
SELECT year(n.time)::INTEGER AS year,
    CASE WHEN n.copy > 1 THEN 'repeated'
         WHEN n.received_at < n.newest THEN 'superseded'
         WHEN q.reason IS NOT NULL THEN q.reason
         WHEN n.raw_value IS NULL THEN 'value_missing'
         WHEN n.sample_id IN (SELECT sample_id FROM sample_exclusions) THEN 'sample_excluded'
         ELSE 'used' END AS fate,
    count(*) AS n_rows
FROM numbered n
LEFT JOIN quarantine_readings q
    ON q.site = n.site AND q.time = n.time AND q.measurement = n.measurement
    AND q.project IS NOT DISTINCT FROM n.project AND q.sample_id IS NOT DISTINCT FROM n.sample_id
GROUP BY 1, 2
