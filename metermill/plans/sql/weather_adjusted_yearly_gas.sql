-- uses: heating_hours, heating_signatures
WITH years AS (
    SELECT building_id, year(reading_date)::INT AS reading_year, count(*) AS row_count,
        sum(consumption) AS actual_gas, sum(base_load + gas_per_degree * degrees) AS expected_gas,
        if(expected_gas < 0.01, NULL, actual_gas / expected_gas) AS use_index
    FROM heating_hours JOIN heating_signatures USING (building_id)
    WHERE base_load IS NOT NULL
    GROUP BY building_id, reading_year
)
SELECT this.*, before.use_index AS previous_index
FROM years this
LEFT JOIN years before
    ON before.building_id = this.building_id AND before.reading_year = this.reading_year - 1
