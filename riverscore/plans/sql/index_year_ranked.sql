-- Index rows with the rank of their site among the sites of the same end year.
SELECT i.*, r.site_rank,
    CASE i.parameter WHEN 'WQI' THEN 0 WHEN 'Turbidity' THEN 1 WHEN 'SINitrogen' THEN 2
        WHEN 'Phosphorus' THEN 3 WHEN 'Ecoli' THEN 4 WHEN 'pH' THEN 5 WHEN 'Oxygen' THEN 6
        WHEN 'Temperature' THEN 7 WHEN 'Ammonia' THEN 8 WHEN 'Nitrate' THEN 9 END AS ord
FROM index_long i
JOIN site_rank r ON i.site = r.site AND i.year_end = r.year_end
