-- Site windows per window end year and band (NULL band for a NULL index), and the complete ones.
SELECT b.year_end, b.band, count(*) AS n_windows, count_if(w.n_group >= 30) AS n_complete
FROM index_band b
JOIN window_scores w ON w.site = b.site AND w.year_start = b.year_start AND w.year_end = b.year_end
GROUP BY b.year_end, b.band
