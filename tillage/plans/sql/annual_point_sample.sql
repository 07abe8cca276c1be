WITH o AS (SELECT DISTINCT series_id, observation_date, TRY_CAST(trim(value) AS DOUBLE) AS v FROM index_observations)
SELECT o.series_id, i.frequency, CAST(year(o.observation_date) AS INTEGER) AS year, round(avg(o.v), 2) AS value
FROM o LEFT JOIN index_series i USING (series_id)
WHERE o.observation_date >= DATE '2000-01-01' AND month(o.observation_date) = 1 AND day(o.observation_date) = 1
GROUP BY o.series_id, i.frequency, year(o.observation_date)
