WITH parts AS (
    SELECT msg_id, aqi,
           if(isfinite(pm25), pm25 * 2.1::DOUBLE, NULL) AS fine,
           if(isfinite(pm10), pm10 * 1.2::DOUBLE, NULL) AS coarse,
           if(isfinite(no2), no2 * 1.5::DOUBLE, NULL) AS gas,
           greatest(fine, coarse, gas) AS worst
    FROM air_quality
)
SELECT msg_id, trunc(worst)::BIGINT AS computed_aqi,
       CASE worst WHEN fine THEN 'pm25' WHEN coarse THEN 'pm10' WHEN gas THEN 'no2' END AS dominant,
       coalesce(aqi, computed_aqi) AS final_aqi,
       CASE WHEN worst IS NULL THEN 'UNKNOWN' WHEN aqi IS NULL THEN 'FILLED'
            WHEN abs(aqi - computed_aqi) <= 1 THEN 'MATCH' ELSE 'DIFFERS' END AS status
FROM parts
