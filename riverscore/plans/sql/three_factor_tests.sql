-- Tests with the fixed determinand limits only (no seasonal override).
SELECT site_name, region, site, time, project, sample_id, parameter, value, lower, upper,
    (value < lower OR value > upper) AS fail,
    CASE WHEN (value < lower OR value > upper) = false THEN 0.0
         WHEN value > lower AND value > upper THEN (CASE WHEN upper <> 0 THEN value / upper END) - 1
         WHEN NOT (value > lower AND value > upper) THEN (CASE WHEN value <> 0 THEN lower / value END) - 1
    END AS excursion,
    coalesce((value < lower OR value > upper) AND NOT (value > lower AND value > upper)
             AND value = 0 AND lower <> 0, false) AS infinite
FROM (
    SELECT l.*, d.lower, d.upper
    FROM samples_long l LEFT JOIN determinands d ON l.parameter = d.parameter
)
