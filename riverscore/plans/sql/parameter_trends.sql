-- Seasonal Kendall test: pairs of like months, variance per month with its ties.
SELECT n.site_name, n.region, n.site, n.parameter, n.n_months, coalesce(p.s, 0) AS s,
    CASE WHEN v.var = 0 THEN NULL WHEN p.s > 0 THEN (p.s - 1) / sqrt(v.var)
         WHEN p.s < 0 THEN (p.s + 1) / sqrt(v.var) ELSE 0 END AS z, p.slope
FROM (SELECT site_name, region, site, parameter, count(*) AS n_months FROM monthly_medians GROUP BY ALL) n
JOIN (
    SELECT site, parameter, sum(n * (n - 1) * (2 * n + 5) - ties) / 18 AS var
    FROM (
        SELECT site, parameter, m, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties
        FROM (SELECT site, parameter, m, x, count(*) AS t FROM monthly_medians GROUP BY ALL) GROUP BY ALL
    ) GROUP BY ALL
) v USING (site, parameter)
LEFT JOIN (
    SELECT a.site, a.parameter, CAST(sum(sign(b.x - a.x)) AS BIGINT) AS s, median((b.x - a.x) / (b.y - a.y)) AS slope
    FROM monthly_medians a JOIN monthly_medians b
        ON a.site = b.site AND a.parameter = b.parameter AND a.m = b.m AND a.y < b.y
    GROUP BY ALL
) p USING (site, parameter)
