SELECT courier, count(*) AS count, round(100.0 * count(*) / sum(count(*)) OVER (), 3) AS porcentaje
FROM shop_carrito GROUP BY courier
