-- First and last sample year of each site after exclusions.
SELECT site_name, region, site, CAST(min(year(time)) AS INTEGER) AS year_min,
       CAST(max(year(time)) AS INTEGER) AS year_max
FROM kept_samples
GROUP BY site_name, region, site
