-- Site visits whose readings carry several (project, sample_id) pairs.
SELECT site, time, CAST(count(DISTINCT (project, sample_id)) AS BIGINT) AS n_samples,
    CAST(count(*) AS BIGINT) AS n_readings, bool_or(sample_id IS NULL) AS has_null_sample_id
FROM typed_readings
GROUP BY site, time
HAVING count(DISTINCT (project, sample_id)) > 1
