SELECT fecha, count(*) AS carts, CAST(round(sum(CAST(monto_DLS AS DECIMAL(28, 6))), 3) AS DOUBLE) AS usd
FROM paid GROUP BY fecha
