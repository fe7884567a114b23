SELECT created_at::DATE AS sale_date, status, count(*) AS units,
       round(ifnull(sum(sale_price), 0)::DECIMAL(28, 9), 2)::DOUBLE AS revenue
FROM $latest_items
GROUP BY ALL
