-- Every set of two or more parameters, compared with every sample of the region.
WITH outcomes AS (
    SELECT region, site, time, project, sample_id,
           list(parameter) FILTER (WHERE value IS NOT NULL) AS tested, list(parameter) FILTER (WHERE fail) AS failed
    FROM guideline_tests GROUP BY ALL
),
names AS (SELECT DISTINCT parameter FROM guideline_tests),
numbered AS (SELECT parameter, row_number() OVER (ORDER BY encode(parameter)) - 1 AS i FROM names),
sets AS (
    SELECT s.bits, list(parameter ORDER BY i) AS members
    FROM (SELECT unnest(range(1, 512)) AS bits) s JOIN numbered ON (s.bits >> i) & 1 = 1
    GROUP BY s.bits HAVING count(*) > 1
),
counts AS (
    SELECT o.region, s.members, count(*) AS n_tested,
           count(*) FILTER (WHERE list_has_all(coalesce(o.failed, []), s.members)) AS n_failed
    FROM outcomes o JOIN sets s ON list_has_all(coalesce(o.tested, []), s.members)
    GROUP BY ALL
),
frequent AS (
    SELECT c.* FROM counts c
    WHERE n_failed > 0 AND n_failed >= 0.01 * (SELECT count(*) FROM outcomes o WHERE o.region = c.region)
),
shares AS (
    SELECT f.region, f.members, m.member, count(*) FILTER (WHERE list_contains(o.failed, m.member)) / f.n_tested AS share
    FROM frequent f, unnest(f.members) AS m(member)
    JOIN outcomes o ON o.region = f.region AND list_has_all(coalesce(o.tested, []), f.members)
    GROUP BY f.region, f.members, m.member, f.n_tested
)
SELECT f.region, array_to_string(f.members, '+') AS parameters, f.n_failed, f.n_tested,
       f.n_failed / (f.n_tested * product(s.share)) AS lift
FROM frequent f JOIN shares s ON s.region = f.region AND s.members = f.members
GROUP BY f.region, f.members, f.n_failed, f.n_tested
