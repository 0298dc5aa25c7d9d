-- Current readings with the value (first censoring mark removed) and quality code parsed.
SELECT c.*,
    CASE WHEN regexp_matches(trim(regexp_replace(raw_value, '^([^<>]*)[<>]', '\1')),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(regexp_replace(raw_value, '^([^<>]*)[<>]', '\1')) AS DOUBLE) END AS value,
    CASE WHEN regexp_matches(trim(raw_quality), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trunc(CAST(trim(raw_quality) AS DOUBLE)) AS INTEGER) END AS quality
FROM current_readings c
