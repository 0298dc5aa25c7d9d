-- Colour of the index and of each coloured parameter.
SELECT 'WQI' AS series, 'blue' AS colour
UNION ALL
SELECT parameter, colour FROM determinands WHERE colour IS NOT NULL
