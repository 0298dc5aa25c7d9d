-- Site windows ranked within each end year by lost points, worst first.
SELECT year_end,
    CAST(row_number() OVER (PARTITION BY year_end
        ORDER BY 100 - wqi DESC NULLS LAST, site_name COLLATE "C", site COLLATE "C") AS INTEGER) AS site_rank,
    site_name, region, site, 100 - wqi AS deficit,
    CAST(count(*) OVER (PARTITION BY year_end) AS BIGINT) AS n_sites
FROM window_scores
