SELECT CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3-5' ELSE '6+' END AS paid_carts,
       count(*) AS customers, CAST(round(sum(usd), 3) AS DOUBLE) AS usd
FROM (
    SELECT id_cliente, count(DISTINCT id) AS n, sum(CAST(monto_DLS AS DECIMAL(28, 6))) AS usd
    FROM paid WHERE id_ShCli IS NOT NULL GROUP BY id_cliente
)
GROUP BY 1
