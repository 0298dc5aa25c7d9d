-- Product-limit estimate per site and parameter: each value's share is the product over all greater values.
WITH readings AS (
    SELECT t.site_name, t.region, t.site, t.parameter, t.value,
           coalesce(regexp_matches(p.raw_value, '^[^<>]*<'), false) AS below
    FROM typed_readings t
    JOIN parsed_current p ON p.site = t.site AND p.time = t.time AND p.measurement = t.measurement
        AND p.project IS NOT DISTINCT FROM t.project AND p.sample_id IS NOT DISTINCT FROM t.sample_id
    WHERE t.parameter IS NOT NULL AND t.value IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM sample_exclusions x WHERE x.sample_id = t.sample_id)
),
series AS (
    SELECT site_name, region, site, parameter, count(*) AS n, count(*) FILTER (WHERE below) AS n_below, min(value) AS least
    FROM readings GROUP BY ALL
),
measured AS (
    SELECT v.site, v.parameter, v.value, v.d / (
        SELECT count(*) FROM readings r WHERE r.site = v.site AND r.parameter = v.parameter AND r.value <= v.value
    ) AS hazard
    FROM (SELECT site, parameter, value, count(*) AS d FROM readings WHERE NOT below GROUP BY ALL) v
),
shares AS (
    SELECT m.site, m.parameter, m.value, m.hazard, coalesce(product(1 - g.hazard), 1) AS share
    FROM measured m
    LEFT JOIN measured g ON g.site = m.site AND g.parameter = m.parameter AND g.value > m.value
    GROUP BY ALL
),
summed AS (
    SELECT site, parameter, sum(value * share * hazard) AS total, min(share * (1 - hazard)) AS rest,
           min(value) FILTER (WHERE share >= 0.25 - 1e-9) AS q1,
           min(value) FILTER (WHERE share >= 0.5 - 1e-9) AS q2,
           min(value) FILTER (WHERE share >= 0.75 - 1e-9) AS q3
    FROM shares GROUP BY ALL
)
SELECT s.site_name, s.region, s.site, s.parameter, s.n, s.n_below,
       round(m.total + s.least * m.rest, 12) AS mean,
       CASE WHEN m.rest < 0.25 - 1e-9 THEN m.q1 END AS q1,
       CASE WHEN m.rest < 0.5 - 1e-9 THEN m.q2 END AS median,
       CASE WHEN m.rest < 0.75 - 1e-9 THEN m.q3 END AS q3
FROM series s
LEFT JOIN summed m ON m.site = s.site AND m.parameter = s.parameter
