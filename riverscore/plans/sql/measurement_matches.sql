-- Each unknown measurement name with the most similar known one.
WITH known AS (
    SELECT parameter, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS name
    FROM (
        SELECT parameter, measurement AS name FROM determinands
        UNION SELECT parameter, request_name FROM determinands
        UNION SELECT parameter, public_name FROM determinands
    )
    WHERE name IS NOT NULL
),
unknown AS (
    SELECT measurement, count(*) AS n_readings, trim(regexp_replace(lower(measurement), '\s+', ' ', 'g')) AS name
    FROM current_readings
    WHERE measurement NOT IN (SELECT measurement FROM determinands WHERE measurement IS NOT NULL)
    GROUP BY measurement
),
compared AS (
    SELECT u.measurement, u.n_readings, k.parameter,
           1 - levenshtein(u.name, k.name) / greatest(length(u.name), length(k.name)) AS similarity
    FROM unknown u, known k
)
SELECT measurement, n_readings,
       CASE WHEN similarity >= 0.6 THEN parameter END AS parameter, CASE WHEN similarity >= 0.6 THEN similarity END AS similarity
FROM compared
QUALIFY row_number() OVER (PARTITION BY measurement ORDER BY similarity DESC, encode(parameter)) = 1
