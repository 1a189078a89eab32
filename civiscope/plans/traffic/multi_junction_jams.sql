WITH congested AS (
    SELECT zone_id, event_ms AS since_ms, least(event_ms + 600000,
               lead(event_ms) OVER (PARTITION BY junction_id ORDER BY event_ms)) AS until_ms
    FROM _counted_traffic
    QUALIFY avg_wait_sec > 180
), moments AS (
    SELECT DISTINCT zone_id, unnest([since_ms, until_ms]) AS from_ms FROM congested
), stretches AS (
    SELECT *, lead(from_ms) OVER (PARTITION BY zone_id ORDER BY from_ms) AS to_ms FROM moments
), jammed AS (
    SELECT zone_id, from_ms, to_ms, count(*) AS junctions,
           from_ms IS DISTINCT FROM lag(to_ms) OVER (PARTITION BY zone_id ORDER BY from_ms) AS opens
    FROM stretches JOIN congested USING (zone_id)
    WHERE since_ms <= from_ms AND from_ms < until_ms
    GROUP BY zone_id, from_ms, to_ms
    HAVING count(*) >= 2
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY zone_id ORDER BY from_ms) AS jam FROM jammed
)
SELECT zone_id, min(from_ms) AS start_ms, max(to_ms) AS end_ms, max(junctions) AS peak_junctions,
       sum(junctions * (to_ms - from_ms))::BIGINT AS junction_ms
FROM numbered
GROUP BY zone_id, jam
