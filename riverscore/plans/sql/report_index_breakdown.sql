-- Window ending the year before 2016: absolute values stacked per site, sites ranked.
SELECT site_name, region, site, year_end, parameter, v AS value, deficit, site_rank,
    CASE WHEN v IS NOT NULL THEN coalesce(sum(v) OVER w, 0) END AS stack_start,
    CASE WHEN v IS NOT NULL THEN coalesce(sum(v) OVER w, 0) + v END AS stack_end
FROM (SELECT *, abs(value) AS v FROM index_year_ranked WHERE year_end = 2015)
WINDOW w AS (PARTITION BY site ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
