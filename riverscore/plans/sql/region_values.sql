-- |value| of one region's samples in the three years before 2016.
SELECT site_name, parameter, label, abs(value) AS v
FROM samples_long
WHERE region = 'South Basin' AND year(time) BETWEEN 2013 AND 2015 AND value IS NOT NULL
