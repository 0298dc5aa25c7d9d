-- Parameters with at least one limit.
SELECT parameter, lower, upper FROM determinands WHERE lower IS NOT NULL OR upper IS NOT NULL
