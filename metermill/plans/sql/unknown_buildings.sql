-- uses: hourly_store
SELECT building_id, count(*) AS hourly_rows, min(reading_date) AS first_date,
    max(reading_date) AS last_date
FROM hourly_store ANTI JOIN buildings USING (building_id)
GROUP BY ALL
