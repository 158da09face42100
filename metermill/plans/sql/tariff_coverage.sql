-- uses: hourly_store
WITH priced AS (
    SELECT *, (
        SELECT count(*) FROM tariffs t
        WHERE t.energy = h.energy AND h.reading_date BETWEEN t.valid_from AND t.valid_to
    ) AS prices
    FROM hourly_store h
)
SELECT energy, date_trunc('month', reading_date)::DATE AS month_start, count(*) AS hourly_rows,
    count(*) FILTER (prices = 0) AS unpriced_rows,
    coalesce(fsum(consumption) FILTER (prices = 0), 0) AS unpriced_consumption,
    count(*) FILTER (prices > 1) AS multi_priced_rows
FROM priced
GROUP BY ALL
