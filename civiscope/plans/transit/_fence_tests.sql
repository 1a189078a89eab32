-- Each valid fix against each usable fence of its route.
WITH edges AS (
    SELECT fence_id, route_id, fence_kind, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM route_fences
    WHERE len(ring) >= 3
      AND len(ring) = len([p FOR p IN ring IF isfinite(p.lat) AND isfinite(p.lon)])
)
SELECT msg_id, fence_kind,
       count(*) FILTER ((a.lat > lat) <> (b.lat > lat)
           AND lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)) % 2 = 1
       OR bool_or((b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
           AND lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
           AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)) AS inside
FROM _valid_fixes JOIN edges USING (route_id)
GROUP BY msg_id, fence_id, fence_kind
