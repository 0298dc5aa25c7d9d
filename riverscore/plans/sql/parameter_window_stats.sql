-- Tests of every window (a test in up to three windows), per window and parameter.
SELECT w.site_name, w.region, w.site, w.year_start, w.year_end, t.parameter,
    CAST(count(*) AS BIGINT) AS n_sample,
    CAST(count(t.value) AS BIGINT) AS n_not_na,
    CAST(count(*) FILTER (WHERE t.fail) AS BIGINT) AS fail_sum,
    coalesce(sum(t.excursion), 0.0) AS excursion_sum,
    bool_or(t.infinite) AS infinite
FROM site_windows w
JOIN guideline_tests t
  ON t.site = w.site AND year(t.time) BETWEEN w.year_start AND w.year_end
GROUP BY w.site_name, w.region, w.site, w.year_start, w.year_end, t.parameter
