SELECT provincia, courier, count(*) AS carts,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY provincia), 3) AS pct
FROM wide GROUP BY provincia, courier
