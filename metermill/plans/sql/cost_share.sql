-- uses: enriched_units
SELECT energy, sum(cost_units) / 1000 AS total_cost,
    round_even(1000 * sum(cost_units) / nullif(sum(sum(cost_units)) OVER (), 0), 0) / 10
        AS share_pct,
    row_number() OVER (ORDER BY sum(cost_units) DESC, energy)::INT AS sort_position
FROM enriched_units
WHERE recent
GROUP BY energy
