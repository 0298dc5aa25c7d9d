-- Sample keys with more than one reading of a parameter.
SELECT site_name, region, site, time, project, sample_id, parameter, count(*) AS count
FROM typed_readings
WHERE parameter IS NOT NULL
GROUP BY site_name, region, site, time, project, sample_id, parameter
HAVING count(*) > 1
