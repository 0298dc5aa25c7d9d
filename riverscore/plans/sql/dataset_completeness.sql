-- Windows with at least 30 samples are complete.
SELECT site_name, region, site, year_start, year_end, n_group, n_group >= 30 AS complete
FROM window_scores
