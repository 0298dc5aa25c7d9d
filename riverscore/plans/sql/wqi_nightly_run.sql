-- The published index rebuilt from all raw tables (history from 2007 on).
SELECT * FROM index_long
