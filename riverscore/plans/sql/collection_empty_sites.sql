-- Member sites of the collection without a scanned reading.
SELECT DISTINCT site FROM collections
WHERE collection = 'Upper Kōwhai round 00-000'
  AND site NOT IN (SELECT site FROM collection_scan)
