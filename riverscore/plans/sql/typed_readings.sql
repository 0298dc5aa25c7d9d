-- Programme readings of listed sites with parameter, value and quality.
SELECT s.site_name, s.region, p.site, p.time, p.project, p.sample_id, p.measurement,
       d.parameter, p.value, p.quality, p.qa_comment
FROM parsed_current p
JOIN monitoring_sites s ON p.site = s.site
LEFT JOIN determinands d ON p.measurement = d.measurement
WHERE (p.project = 'SW SoE' OR p.project IS NULL)
  AND (p.quality >= 0 OR p.quality IS NULL)
