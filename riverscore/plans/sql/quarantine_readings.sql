-- Current readings failing a check, with the first reason.
SELECT site, time, measurement, project, sample_id, raw_value, raw_quality, reason
FROM (
    SELECT p.*,
        CASE WHEN p.site NOT IN (SELECT site FROM monitoring_sites) THEN 'site_not_listed'
             WHEN p.project IS NOT NULL AND p.project <> 'SW SoE' THEN 'project_excluded'
             WHEN p.quality IS NOT NULL AND p.quality < 0 THEN 'quality_below_minimum'
             WHEN p.measurement NOT IN (SELECT measurement FROM determinands WHERE measurement IS NOT NULL)
                  THEN 'measurement_unmapped'
             WHEN p.raw_value IS NOT NULL AND p.value IS NULL THEN 'value_unparsed'
        END AS reason
    FROM parsed_current p
)
WHERE reason IS NOT NULL
