-- Reading keys delivered more than once.
SELECT site, time, measurement, project, sample_id,
    CAST(count(*) AS BIGINT) AS n_deliveries,
    CAST(count(DISTINCT (raw_value, raw_quality, qa_comment, received_at)) AS BIGINT) AS n_distinct_rows,
    CAST(count(DISTINCT coalesce(raw_value, chr(0))) AS BIGINT) AS n_values,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM observations
GROUP BY site, time, measurement, project, sample_id
HAVING count(*) > 1
