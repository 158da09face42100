-- uses: correlation_matrix
SELECT variable_a, variable_b, correlation,
    row_number() OVER (ORDER BY correlation DESC, variable_a, variable_b)::INT AS sort_position
FROM correlation_matrix
WHERE variable_a <> variable_b AND abs(correlation) >= 0.5
