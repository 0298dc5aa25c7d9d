-- Each distinct archived value text as a number after removing every mark.
SELECT raw_value,
    CASE WHEN regexp_matches(trim(replace(replace(raw_value, '<', ''), '>', '')),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(replace(replace(raw_value, '<', ''), '>', '')) AS DOUBLE) END AS value
FROM (SELECT DISTINCT unnest("values") AS raw_value FROM series)
