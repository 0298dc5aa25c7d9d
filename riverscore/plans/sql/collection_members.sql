-- Distinct member sites and measurements of the collection.
SELECT DISTINCT 'site' AS member_kind, site AS member FROM collections WHERE collection = 'Upper Kōwhai round 00-000'
UNION
SELECT DISTINCT 'measurement', measurement FROM collections WHERE collection = 'Upper Kōwhai round 00-000'
