-- Sites silent for more than twice the median number of days between sampling days.
WITH days AS (
    SELECT DISTINCT o.site, o.time::DATE AS day
    FROM observations o
    WHERE (o.project = 'SW SoE' OR o.project IS NULL) AND o.site IN (SELECT site FROM monitoring_sites)
),
gaps AS (SELECT site, day, day - lag(day) OVER (PARTITION BY site ORDER BY day) AS gap FROM days),
rhythm AS (SELECT site, max(day) AS last_sampled, median(gap) AS usual_days FROM gaps GROUP BY site)
SELECT s.site_name, s.region, r.site, r.last_sampled, r.usual_days,
       ((SELECT max(day) FROM days) - r.last_sampled)::INTEGER AS silent_days
FROM rhythm r JOIN monitoring_sites s ON s.site = r.site
WHERE (SELECT max(day) FROM days) - r.last_sampled > 2 * r.usual_days
