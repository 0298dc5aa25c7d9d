-- Distances between all pairs of placed sites, the five smallest for each.
WITH placed AS (SELECT site, easting, northing FROM site_enrich WHERE easting <> 0 AND northing <> 0)
SELECT site, neighbour_rank::INTEGER AS neighbour_rank, neighbour, distance_m
FROM (
    SELECT site, neighbour, distance_m,
           row_number() OVER (PARTITION BY site ORDER BY distance_m, encode(neighbour)) AS neighbour_rank
    FROM (
        SELECT a.site, b.site AS neighbour,
               floor(sqrt((a.easting - b.easting) ** 2 + (a.northing - b.northing) ** 2) + 0.5)::BIGINT AS distance_m
        FROM placed a JOIN placed b ON a.site <> b.site
    )
)
WHERE neighbour_rank <= 5
