-- One row per window with its index.
SELECT * FROM water_quality_index
