-- Per window: samples, tests with values, failures, failed parameters, excursion.
SELECT site_name, region, site, year_start, year_end,
    CAST(max(n_sample) AS BIGINT) AS n_group,
    CAST(sum(n_not_na) AS BIGINT) AS n_all_samples,
    CAST(sum(fail_sum) AS BIGINT) AS fail_total,
    sum(excursion_sum) AS excursion_total,
    CAST(count(*) FILTER (WHERE fail_sum > 0) AS INTEGER) AS n_failed_parameters,
    bool_or(infinite) AS infinite
FROM parameter_window_stats
GROUP BY site_name, region, site, year_start, year_end
