SELECT msg_id, topic, doc IS NOT NULL AS decoded, strings[device] AS device_id,
       strings[area] AS area_id, epoch_ms(integers['timestamp']) AS event_time,
       if(topic = 'bus_gps', numbers['lat'], NULL) AS lat,
       if(topic = 'bus_gps', numbers['lon'], NULL) AS lon,
       if(topic = 'bus_gps', numbers['speed_kmh'], NULL) AS speed_kmh,
       if(topic = 'bus_gps', try_cast(integers['occupancy_pct'] AS INT), NULL) AS occupancy_pct,
       if(topic = 'smart_meters', numbers['kwh_reading'], NULL) AS kwh_reading,
       if(topic = 'smart_meters', numbers['voltage'], NULL) AS voltage,
       if(topic = 'smart_meters', numbers['power_factor'], NULL) AS power_factor,
       if(topic = 'air_quality', numbers['pm25'], NULL) AS pm25,
       if(topic = 'air_quality', numbers['pm10'], NULL) AS pm10,
       if(topic = 'air_quality', numbers['no2'], NULL) AS no2,
       if(topic = 'air_quality', try_cast(integers['aqi'] AS INT), NULL) AS aqi,
       if(topic = 'traffic_signals', try_cast(integers['vehicle_count'] AS INT), NULL)
           AS vehicle_count,
       if(topic = 'traffic_signals', try_cast(integers['avg_wait_sec'] AS INT), NULL)
           AS avg_wait_sec,
       if(topic = 'traffic_signals', strings['signal_phase'], NULL) AS signal_phase
FROM _parsed_messages
JOIN (VALUES ('bus_gps', 'bus_id', 'route_id'), ('smart_meters', 'meter_id', 'ward_id'),
             ('air_quality', 'sensor_id', 'zone'), ('traffic_signals', 'junction_id', 'zone')
     ) AS feeds(topic, device, area) USING (topic)
