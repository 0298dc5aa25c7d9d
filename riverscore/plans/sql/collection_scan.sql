-- Current readings of every member site with every member measurement.
SELECT * FROM current_readings
WHERE site IN (SELECT site FROM collections WHERE collection = 'Upper Kōwhai round 00-000')
  AND measurement IN (SELECT measurement FROM collections WHERE collection = 'Upper Kōwhai round 00-000')
