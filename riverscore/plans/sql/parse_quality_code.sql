-- Each distinct quality text as an integer code, and whether it passes.
SELECT raw_quality, quality, coalesce(quality >= 0, true) AS passes
FROM (
    SELECT raw_quality,
        CASE WHEN regexp_matches(trim(raw_quality), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trunc(CAST(trim(raw_quality) AS DOUBLE)) AS INTEGER) END AS quality
    FROM (SELECT DISTINCT raw_quality FROM observations)
)
