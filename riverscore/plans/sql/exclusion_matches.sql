-- Each excluded id: times listed, samples it removes, latest flag time.
SELECT e.sample_id, CAST(count(*) AS BIGINT) AS n_listed,
    CAST(coalesce(any_value(m.n), 0) AS BIGINT) AS n_samples,
    coalesce(any_value(m.n), 0) > 0 AS matched,
    max(e.flagged_at) AS last_flagged_at
FROM sample_exclusions e
LEFT JOIN (SELECT sample_id, count(*) AS n FROM samples_wide GROUP BY sample_id) m
  ON e.sample_id = m.sample_id
GROUP BY e.sample_id
