-- uses: enriched_units, savings_potential
SELECT unnest(['annual_consumption', 'annual_cost']) AS metric, energy AS item,
    year(reading_date)::INT AS report_year,
    unnest([sum(cents) / 100, sum(cost_units) / 1000]) AS amount
FROM enriched_units
GROUP BY item, report_year
UNION ALL
SELECT 'mean_per_m2', building_type, NULL, avg(per_m2) FROM enriched_units GROUP BY building_type
UNION ALL
SELECT 'building_count', rating, NULL, count(*) FROM buildings GROUP BY rating
UNION ALL
SELECT 'total_savings', 'all', NULL, coalesce(sum(savings), 0) FROM savings_potential
