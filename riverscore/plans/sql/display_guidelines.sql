-- Limits as drawn beside distributions: lower limits under 0.01 and the Oxygen upper limit hidden.
SELECT parameter,
    CASE WHEN lower >= 0.01 THEN lower END AS guide_lower,
    CASE WHEN parameter NOT IN ('Oxygen') THEN upper END AS guide_upper
FROM determinands
