-- Each distinct reading text as a number; censored when a mark was removed.
SELECT raw_value,
    CASE WHEN regexp_matches(trim(regexp_replace(raw_value, '^([^<>]*)[<>]', '\1')),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(regexp_replace(raw_value, '^([^<>]*)[<>]', '\1')) AS DOUBLE) END AS value,
    coalesce(regexp_matches(raw_value, '[<>]'), false) AS censored
FROM (SELECT DISTINCT raw_value FROM observations)
