-- Each determinand with label, limits and whether it is scored.
SELECT parameter, measurement,
    CASE WHEN units IS NULL THEN public_name ELSE public_name || ' [' || units || ']' END AS label,
    lower, upper, (lower IS NOT NULL OR upper IS NOT NULL) AS scored
FROM determinands
