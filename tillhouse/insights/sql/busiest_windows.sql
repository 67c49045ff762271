-- For each "place" in "hourly" (place, hour, n), the shortest run of hours with 80% of its rows.
SELECT place, sum(n)::BIGINT AS tx_count, open_hour::INT AS open_hour,
       ((open_hour + hours_open) % 24)::INT AS close_hour, hours_open::INT AS hours_open,
       sum(n) FILTER ((hour - open_hour + 24) % 24 < hours_open) AS covered
FROM (SELECT *, unnest(range(1, 25)) AS hours_open
      FROM (SELECT *, unnest(range(24)) AS open_hour FROM hourly))
GROUP BY place, open_hour, hours_open
HAVING covered * 5 >= tx_count * 4
QUALIFY row_number() OVER (PARTITION BY place ORDER BY hours_open, covered DESC, open_hour) = 1
