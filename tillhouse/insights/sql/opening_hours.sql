WITH hourly AS (
    SELECT struct_pack(city_id, category) AS place, hour(utc_time) AS hour, count(*) AS n
    FROM ${labelled_purchases}
    WHERE city_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT place.*, tx_count, open_hour, close_hour, hours_open, covered / tx_count AS covered_share
FROM ${busiest_windows}
