SELECT msg_id, meter_id, ward_id, event_ms, window_start, watermark_ms,
       watermark_ms - epoch_ms(window_start) - 900000 AS missed_by_ms
FROM _meter_lateness WHERE is_late
