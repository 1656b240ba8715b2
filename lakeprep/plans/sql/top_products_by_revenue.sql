SELECT row_number() OVER (ORDER BY usd DESC NULLS LAST, id_articulo_ppal ASC NULLS LAST) AS rank,
       id_articulo_ppal, articulo, carts, usd
FROM (
    SELECT id_articulo_ppal, min(articulo) AS articulo, count(*) AS carts,
           CAST(round(sum(CAST(monto_DLS AS DECIMAL(28, 6))), 3) AS DOUBLE) AS usd
    FROM paid WHERE id_ShArt IS NOT NULL GROUP BY id_articulo_ppal
)
ORDER BY usd DESC NULLS LAST, id_articulo_ppal ASC NULLS LAST
LIMIT 20
