SELECT id_cliente, dias, compras, usd,
       1 + floor(5 * (rank() OVER (ORDER BY dias DESC) - 1) / count(*) OVER ()) AS r,
       1 + floor(5 * (rank() OVER (ORDER BY compras) - 1) / count(*) OVER ()) AS f,
       1 + floor(5 * (rank() OVER (ORDER BY usd) - 1) / count(*) OVER ()) AS m
FROM (
    SELECT id_cliente, (SELECT max(fecha) FROM facts WHERE pagado AND id_cliente <> 1) - max(fecha) AS dias, count(*) AS compras,
           CAST(round(sum(CAST(coalesce(monto_DLS, 0) AS DECIMAL(28, 6))), 3) AS DOUBLE) AS usd
    FROM facts WHERE pagado AND fecha IS NOT NULL AND id_cliente <> 1 GROUP BY 1
)
