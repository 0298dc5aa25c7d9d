-- Listed sites with parsed catalogue coordinates.
SELECT s.site, s.site_name, s.region,
    CASE WHEN regexp_matches(trim(c.easting), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(c.easting) AS DOUBLE) END AS easting,
    CASE WHEN regexp_matches(trim(c.northing), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(c.northing) AS DOUBLE) END AS northing,
    c.site IS NOT NULL AS in_catalog
FROM monitoring_sites s
LEFT JOIN site_catalog c ON s.site = c.site
