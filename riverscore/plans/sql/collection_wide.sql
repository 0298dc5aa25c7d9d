-- The collection as one row per site and time with a column per parameter.
SELECT r.site, r.time,
    CASE WHEN regexp_matches(trim(c.easting), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(c.easting) AS DOUBLE) END AS easting,
    CASE WHEN regexp_matches(trim(c.northing), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(c.northing) AS DOUBLE) END AS northing,
    r.turbidity, r.nitrite, r.phosphorus, r.ecoli, r.ph, r.oxygen, r.temperature, r.ammonia, r.nitrate
FROM (
    SELECT site, time,
        max(CASE WHEN parameter = 'Turbidity' THEN v END) AS turbidity,
        max(CASE WHEN parameter = 'Nitrite' THEN v END) AS nitrite,
        max(CASE WHEN parameter = 'Phosphorus' THEN v END) AS phosphorus,
        max(CASE WHEN parameter = 'Ecoli' THEN v END) AS ecoli,
        max(CASE WHEN parameter = 'pH' THEN v END) AS ph,
        max(CASE WHEN parameter = 'Oxygen' THEN v END) AS oxygen,
        max(CASE WHEN parameter = 'Temperature' THEN v END) AS temperature,
        max(CASE WHEN parameter = 'Ammonia' THEN v END) AS ammonia,
        max(CASE WHEN parameter = 'Nitrate' THEN v END) AS nitrate
    FROM (
        SELECT s.site, s.time, d.parameter,
            CASE WHEN regexp_matches(trim(replace(replace(s.raw_value, '<', ''), '>', '')),
                                     '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN CAST(trim(replace(replace(s.raw_value, '<', ''), '>', '')) AS DOUBLE) END AS v
        FROM collection_scan s JOIN determinands d ON s.measurement = d.measurement
    )
    GROUP BY site, time
) r
LEFT JOIN site_catalog c ON r.site = c.site
