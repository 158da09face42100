-- uses: parse_readings
SELECT building_id, ts, energy, consumption, unit, ts::DATE AS reading_date,
    hour(ts)::INT AS hour_of_day, year(ts)::INT AS reading_year, month(ts)::INT AS reading_month
FROM parse_readings
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY building_id, ts, energy ORDER BY consumption, unit) = 1
