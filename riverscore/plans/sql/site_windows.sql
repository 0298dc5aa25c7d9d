-- Every candidate window of each site: one ending in each year of its span.
SELECT site_name, region, site, CAST(e - 2 AS INTEGER) AS year_start, CAST(e AS INTEGER) AS year_end
FROM (
    SELECT site_name, region, site, unnest(generate_series(min(year(time)), max(year(time)))) AS e
    FROM kept_samples
    GROUP BY site_name, region, site
)
