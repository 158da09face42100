-- uses: audit_scorecard
SELECT building_id,
    row_number() OVER (ORDER BY mean_rating_gap DESC, spike_count DESC, mean_per_m2 DESC,
        building_id)
        AS sort_position,
    building_name, building_type, town, spike_count, mean_per_m2, mean_cost, mean_rating_gap
FROM audit_scorecard
WHERE many_spikes OR large_gap OR high_intensity
