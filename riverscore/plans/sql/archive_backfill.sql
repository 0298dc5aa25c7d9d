-- Current readings, then archived readings that no delivery has.
SELECT *, 'delivery' AS source FROM current_readings
UNION ALL BY NAME
SELECT site, time, measurement, raw_value, 'archive' AS source
FROM (
    SELECT site, measurement, unnest("times") AS time, unnest("values") AS raw_value,
        unnest(range(len("times"))) AS i
    FROM (SELECT DISTINCT * FROM series)
) a
WHERE time IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM current_readings c
        WHERE c.site = a.site AND c.time = a.time AND c.measurement = a.measurement)
QUALIFY row_number() OVER (PARTITION BY site, measurement, time ORDER BY i DESC) = 1
