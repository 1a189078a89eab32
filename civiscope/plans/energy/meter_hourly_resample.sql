WITH hours AS (
    SELECT DISTINCT meter_id, date_trunc('hour', event_time) + to_hours(ahead) AS hour_start
    FROM _counted_meters, range(7) AS steps(ahead)
)
SELECT hours.meter_id, hour_start,
       if(a.event_ms = b.event_ms, a.kwh_reading, a.kwh_reading + (b.kwh_reading - a.kwh_reading)
          * (epoch_ms(hour_start) - a.event_ms) / (b.event_ms - a.event_ms)) AS register_kwh,
       b.event_ms - a.event_ms AS span_ms
FROM hours
ASOF JOIN _counted_meters AS a ON a.meter_id = hours.meter_id AND hour_start >= a.event_time
ASOF JOIN _counted_meters AS b ON b.meter_id = hours.meter_id AND hour_start <= b.event_time
WHERE span_ms <= 21600000 AND b.kwh_reading >= a.kwh_reading
