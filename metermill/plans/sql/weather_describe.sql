-- uses: parsed_observations
SELECT measure_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS stddev_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
    quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT unnest(['temperature_c', 'humidity_pct']) AS measure_name)
LEFT JOIN (
    UNPIVOT parsed_observations ON temperature_c, humidity_pct INTO NAME measure_name VALUE v
) USING (measure_name)
GROUP BY ALL
