-- Additive statistics per site, calendar year and parameter.
SELECT site_name, region, site, CAST(year(time) AS INTEGER) AS year, parameter,
    CAST(count(*) AS BIGINT) AS n_sample,
    CAST(count(value) AS BIGINT) AS n_not_na,
    CAST(count(*) FILTER (WHERE fail) AS BIGINT) AS fail_sum,
    coalesce(sum(excursion), 0.0) AS excursion_sum,
    bool_or(infinite) AS infinite
FROM guideline_tests
GROUP BY site_name, region, site, year(time), parameter
