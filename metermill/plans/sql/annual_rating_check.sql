-- uses: enriched_units
WITH meters AS (
    SELECT building_id, rating, rating_value, area_m2, energy, avg(consumption) AS hourly
    FROM enriched_units
    WHERE energy IN ('electricite', 'gaz') AND area_m2 > 0
    GROUP BY ALL
)
SELECT building_id, rating, sum(hourly) * 8760 / area_m2 AS yearly_kwh_m2,
    CASE
        WHEN yearly_kwh_m2 <= 50 THEN 'A'
        WHEN yearly_kwh_m2 <= 90 THEN 'B'
        WHEN yearly_kwh_m2 <= 150 THEN 'C'
        WHEN yearly_kwh_m2 <= 230 THEN 'D'
        WHEN yearly_kwh_m2 <= 330 THEN 'E'
        WHEN yearly_kwh_m2 <= 450 THEN 'F'
        ELSE 'G'
    END AS implied_rating,
    yearly_kwh_m2 - rating_value AS rating_gap, coalesce(rating_gap > 50, false) AS mismatch,
    area_m2 * greatest(yearly_kwh_m2 - CASE rating WHEN 'A' THEN 50 WHEN 'B' THEN 90 ELSE 150 END,
        0)
        AS yearly_savings_kwh
FROM meters
GROUP BY building_id, rating, rating_value, area_m2
