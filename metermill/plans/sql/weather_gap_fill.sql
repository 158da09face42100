-- uses: clean_weather
WITH steps AS (
    SELECT w AS here, lead(w) OVER (PARTITION BY town ORDER BY ts_hour) AS there,
        date_diff('hour', ts_hour, there['ts_hour']) AS span
    FROM clean_weather w
), added AS (
    SELECT *, unnest(range(1, span)) AS step FROM steps WHERE span <= 25
)
SELECT town, ts_hour, false AS is_added, temperature_c, humidity_pct, radiation_wm2, wind_kmh,
    precipitation_mm
FROM clean_weather
UNION ALL
SELECT here.town, here.ts_hour + to_hours(step), true,
    here.temperature_c + (there.temperature_c - here.temperature_c) * step / span,
    here.humidity_pct + (there.humidity_pct - here.humidity_pct) * step / span,
    here.radiation_wm2 + (there.radiation_wm2 - here.radiation_wm2) * step / span,
    here.wind_kmh + (there.wind_kmh - here.wind_kmh) * step / span,
    here.precipitation_mm
FROM added
