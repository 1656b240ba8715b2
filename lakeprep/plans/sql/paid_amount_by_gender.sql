SELECT sexo, count(*) AS carts, count(DISTINCT id_ShCli) AS customers,
       CAST(round(sum(CAST(monto_DLS AS DECIMAL(28, 6))), 3) AS DOUBLE) AS usd
FROM paid GROUP BY sexo
