-- Ten rows per window: the index row and nine contribution rows, labelled.
SELECT r.site_name, r.region, r.site, r.year_start, r.year_end, r.n_group, r.n_all_samples,
    r.f1, r.f2, r.f3, 100 - r.wqi AS deficit, r.parameter, r.value, r.row_kind,
    CASE WHEN r.row_kind = 'WQI' THEN NULL
         WHEN d.units IS NULL THEN d.public_name
         ELSE d.public_name || ' [' || d.units || ']' END AS label
FROM (
    SELECT site_name, region, site, year_start, year_end, n_group, n_all_samples, f1, f2, f3, wqi,
           parameter, contribution AS value, 'Parameter Contribution' AS row_kind
    FROM score_sites
    UNION ALL
    SELECT site_name, region, site, year_start, year_end, n_group, n_all_samples, f1, f2, f3, wqi,
           'WQI', wqi, 'WQI'
    FROM water_quality_index
) r
LEFT JOIN determinands d ON r.parameter = d.parameter
