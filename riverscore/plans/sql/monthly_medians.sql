-- One value per site, parameter and sampled month.
SELECT site_name, region, site, parameter, year(time) AS y, month(time) AS m, round(median(value), 6) AS x
FROM samples_long WHERE value IS NOT NULL GROUP BY ALL
