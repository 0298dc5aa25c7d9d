-- Windows holding samples, with the years that hold samples and the sample count.
SELECT w.site_name, w.region, w.site, w.year_start, w.year_end,
    CAST(count(DISTINCT year(k.time)) AS INTEGER) AS n_years,
    CAST(count(*) AS BIGINT) AS n_samples
FROM site_windows w
JOIN kept_samples k ON k.site = w.site AND year(k.time) BETWEEN w.year_start AND w.year_end
GROUP BY w.site_name, w.region, w.site, w.year_start, w.year_end
