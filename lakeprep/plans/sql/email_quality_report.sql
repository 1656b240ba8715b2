SELECT table_name, status, count(*) AS rows,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY table_name), 3) AS pct
FROM (
    SELECT table_name,
           CASE WHEN email IS NULL THEN 'null'
                WHEN strpos(email, '@') = 0 THEN 'no_at'
                WHEN length(email) - length(replace(email, '@', '')) >= 2 THEN 'multi_at'
                ELSE 'ok' END AS status
    FROM (
        SELECT 'shop_carrito' AS table_name, email FROM shop_carrito
        UNION ALL
        SELECT 'shop_clientes', email FROM shop_clientes
    )
)
GROUP BY table_name, status
