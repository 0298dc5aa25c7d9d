-- The index per site and window end year.
SELECT region, site_name, site, year_end, 100 - deficit AS wqi
FROM index_long
WHERE parameter = 'WQI'
