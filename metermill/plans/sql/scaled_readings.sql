-- Clean readings with their value as a whole number of 1e-20.
-- uses: clean_readings
SELECT *, replace(consumption::VARCHAR::DECIMAL(26, 20)::VARCHAR, '.', '')::HUGEINT AS scaled,
    1000000000000000000::HUGEINT AS hundredth
FROM clean_readings
