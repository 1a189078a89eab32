SELECT zone_id, report_date,
       (row_number() OVER (PARTITION BY zone_id, report_date
                           ORDER BY delay DESC, junction_id))::INT AS position,
       junction_id, delay::BIGINT AS delay_vehicle_sec, reports,
       delay / nullif(sum(delay) OVER (PARTITION BY zone_id, report_date), 0) AS zone_share
FROM (
    SELECT zone_id, event_time::DATE AS report_date, junction_id, count(*) AS reports,
           sum(if(vehicle_count > 0, vehicle_count::BIGINT * avg_wait_sec, 0)) AS delay
    FROM _counted_traffic GROUP BY ALL
) QUALIFY position <= 3
