-- Window ending in 2016: signed values stacked per site and row kind, signs apart.
SELECT site_name, region, site, year_end, parameter, row_kind, value, deficit, site_rank,
    CASE WHEN value IS NOT NULL THEN coalesce(sum(value) OVER w, 0) END AS stack_start,
    CASE WHEN value IS NOT NULL THEN coalesce(sum(value) OVER w, 0) + value END AS stack_end
FROM (SELECT *, CASE WHEN value >= 0 THEN 1 WHEN value < 0 THEN -1 END AS sgn
      FROM index_year_ranked WHERE year_end = 2016)
WINDOW w AS (PARTITION BY site, row_kind, sgn ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
