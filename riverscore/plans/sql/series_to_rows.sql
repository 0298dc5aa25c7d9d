-- One numeric row per list position of each archived series.
SELECT site, measurement, CAST(pos AS INTEGER) AS pos, times[pos] AS time,
    CASE WHEN regexp_matches(trim(replace(replace("values"[pos], '<', ''), '>', '')),
                             '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(replace(replace("values"[pos], '<', ''), '>', '')) AS DOUBLE) END AS value
FROM (SELECT *, unnest(generate_series(1, len(times))) AS pos FROM series)
