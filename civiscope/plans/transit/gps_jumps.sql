SELECT here.msg_id, here.bus_id, here.event_ms, here.lat, here.lon,
       here.step_m AS in_m, onward.step_m AS out_m
FROM _bus_steps AS here JOIN _bus_steps AS onward ON onward.prior.msg_id = here.msg_id
WHERE here.step_m > 200 AND here.step_kmh > 120 AND onward.step_m > 200 AND onward.step_kmh > 120
