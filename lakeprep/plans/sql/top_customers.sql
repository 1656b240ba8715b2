SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, id_cliente ASC NULLS LAST) AS rank,
       id_cliente, nombre, apellido, total
FROM (
    SELECT id_cliente, min(nombre) AS nombre, min(apellido) AS apellido,
           CAST(round(sum(CAST(monto AS DECIMAL(28, 6))), 3) AS DOUBLE) AS total
    FROM paid
    WHERE id_ShCli IS NOT NULL
    GROUP BY id_cliente
)
ORDER BY total DESC NULLS LAST, id_cliente ASC NULLS LAST
LIMIT 10
