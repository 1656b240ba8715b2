SELECT CAST(date_trunc('month', s.signup) AS DATE) AS signup_month,
       count(*) AS customers,
       count(v.usd) AS buyers,
       CAST(round(sum(v.usd), 3) AS DOUBLE) AS usd,
       CAST(round(coalesce(sum(v.usd), 0) / count(*), 3) AS DOUBLE) AS usd_per_customer
FROM (
    SELECT id, CAST(min(created) AT TIME ZONE 'UTC' AS DATE) AS signup
    FROM shop_clientes WHERE created IS NOT NULL GROUP BY id
) s
LEFT JOIN (
    SELECT s2.id, sum(p.usd) AS usd
    FROM (
        SELECT id, CAST(min(created) AT TIME ZONE 'UTC' AS DATE) AS signup
        FROM shop_clientes WHERE created IS NOT NULL GROUP BY id
    ) s2
    JOIN (
        SELECT id_cliente, fecha, sum(CAST(monto_DLS AS DECIMAL(28, 6))) AS usd
        FROM (SELECT DISTINCT ON (id) * FROM paid WHERE id_ShCli IS NOT NULL AND fecha IS NOT NULL
              ORDER BY id, fecha DESC, id_cliente DESC NULLS LAST, monto_DLS DESC NULLS LAST)
        GROUP BY 1, 2
    ) p ON p.id_cliente = s2.id
    WHERE p.fecha >= s2.signup AND p.fecha < s2.signup + INTERVAL 12 MONTH
    GROUP BY s2.id
) v ON s.id = v.id
GROUP BY 1
