-- Valid readings with the watermark that earlier arrivals had set.
SELECT *, max(event_ms) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - 2700000 AS watermark_ms,
       coalesce(epoch_ms(window_start) + 900000 <= watermark_ms, false) AS is_late
FROM _valid_meters
