-- Listed sites without a scanned reading.
SELECT site, site_name, region FROM monitoring_sites
WHERE site NOT IN (SELECT site FROM observations_scan)
