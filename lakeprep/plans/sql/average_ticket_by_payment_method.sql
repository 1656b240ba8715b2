SELECT formapago, count(*) AS carts,
       round(avg(CAST(monto_DLS AS DECIMAL(28, 6))), 3) AS avg_usd,
       round(avg(cantidad), 3) AS avg_units
FROM paid GROUP BY formapago
