-- Nine labelled rows per kept sample, NULL values kept.
SELECT u.site_name, u.region, u.site, u.time, u.project, u.sample_id, u.parameter, u.value,
       CASE WHEN d.units IS NULL THEN d.public_name
            ELSE d.public_name || ' [' || d.units || ']' END AS label
FROM (
    SELECT site_name, region, site, time, project, sample_id, 'Turbidity' AS parameter, turbidity AS value FROM kept_samples
    UNION ALL SELECT site_name, region, site, time, project, sample_id, 'SINitrogen', sinitrogen FROM kept_samples
    UNION ALL SELECT site_name, region, site, time, project, sample_id, 'Phosphorus', phosphorus FROM kept_samples
    UNION ALL SELECT site_name, region, site, time, project, sample_id, 'Ecoli', ecoli FROM kept_samples
    UNION ALL SELECT site_name, region, site, time, project, sample_id, 'pH', ph FROM kept_samples
    UNION ALL SELECT site_name, region, site, time, project, sample_id, 'Oxygen', oxygen FROM kept_samples
    UNION ALL SELECT site_name, region, site, time, project, sample_id, 'Temperature', temperature FROM kept_samples
    UNION ALL SELECT site_name, region, site, time, project, sample_id, 'Ammonia', ammonia FROM kept_samples
    UNION ALL SELECT site_name, region, site, time, project, sample_id, 'Nitrate', nitrate FROM kept_samples
) u
LEFT JOIN determinands d ON u.parameter = d.parameter
