SELECT upper(trim(courier, ' ')) AS courier, upper(trim(provincia, ' ')) AS provincia, count(*) AS carts,
       round(avg(date_diff('day', DATE '1970-01-01' + CAST(floor(fecha_pago / 86400) AS INTEGER),
                              DATE '1970-01-01' + CAST(floor(fecha_entrega / 86400) AS INTEGER))), 3) AS avg_days,
       CAST(max(date_diff('day', DATE '1970-01-01' + CAST(floor(fecha_pago / 86400) AS INTEGER),
                                 DATE '1970-01-01' + CAST(floor(fecha_entrega / 86400) AS INTEGER))) AS BIGINT) AS max_days
FROM (SELECT DISTINCT * FROM shop_carrito)
WHERE fecha_pago IS NOT NULL AND fecha_entrega IS NOT NULL
GROUP BY 1, 2
