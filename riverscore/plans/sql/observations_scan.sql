-- Current readings of listed sites and requested measurements from 2007 on.
SELECT s.site_name, s.region, c.site, c.time, c.measurement, c.raw_value, c.raw_quality,
       c.qa_comment, c.project, c.sample_id
FROM current_readings c
JOIN monitoring_sites s ON c.site = s.site
WHERE c.measurement IN (SELECT measurement FROM determinands WHERE measurement IS NOT NULL)
  AND c.time >= TIMESTAMP '2007-01-01 00:00:00'
