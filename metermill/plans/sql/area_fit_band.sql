-- uses: building_daily, area_fit
WITH line AS (
    SELECT point_count, slope, intercept, min(area_m2) AS smallest, max(area_m2) AS largest,
        avg(area_m2) AS centre, regr_sxx(total_consumption, area_m2) AS spread,
        sum(pow(total_consumption - intercept - slope * area_m2, 2))
            / nullif(point_count - 2, 0) AS variance
    FROM building_daily JOIN area_fit ON slope IS NOT NULL
    GROUP BY point_count, slope, intercept
), points AS (
    SELECT *, smallest + (largest - smallest) * (point_no / 99) AS area_m2,
        intercept + slope * area_m2 AS fitted_consumption,
        1.96 * sqrt(variance * (1 / point_count + pow(area_m2 - centre, 2) / spread)) AS margin
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM line)
)
SELECT point_no, area_m2, fitted_consumption, fitted_consumption - margin AS band_low,
    fitted_consumption + margin AS band_high, point_count
FROM points
