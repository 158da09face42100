-- Enriched rows with their fixed-point measures as whole numbers, and whether they are recent.
-- uses: enrich_readings
SELECT *, round(consumption * 100)::BIGINT AS cents, round(cost * 1000)::BIGINT AS cost_units,
    round(per_m2 * 1000)::BIGINT AS per_m2_units,
    MAP {'A': 50, 'B': 90, 'C': 150, 'D': 230, 'E': 330, 'F': 450, 'G': 600}[rating]
        AS rating_value,
    reading_date >= max(reading_date) OVER () - INTERVAL 6 MONTH AS recent
FROM enrich_readings
