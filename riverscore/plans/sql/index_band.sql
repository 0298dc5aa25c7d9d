-- Band of each window's index; outer bands open-ended.
SELECT w.site_name, w.region, w.site, w.year_start, w.year_end, w.wqi, b.band
FROM window_scores w
LEFT JOIN (
    SELECT band,
        CASE WHEN low = min(low) OVER () THEN NULL ELSE low END AS lo,
        CASE WHEN low = max(low) OVER () THEN NULL ELSE high END AS hi
    FROM index_bands
) b ON (b.lo IS NULL OR w.wqi >= b.lo) AND (b.hi IS NULL OR w.wqi < b.hi) AND w.wqi IS NOT NULL
