-- The latest delivery of every reading key (NULL equal to NULL).
SELECT site, time, measurement, raw_value, raw_quality, qa_comment, project, sample_id, received_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY site, time, measurement, project, sample_id
        ORDER BY received_at DESC, raw_value, raw_quality, qa_comment
    ) AS rn
    FROM observations
)
WHERE rn = 1
