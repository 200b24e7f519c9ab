-- uses: current_shape, half_hour_temperature
SELECT current_shape.*, tmpc
FROM current_shape LEFT JOIN half_hour_temperature USING (zone_code, sett_date, sett_period)
