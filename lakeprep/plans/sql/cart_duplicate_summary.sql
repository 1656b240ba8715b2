SELECT
    (SELECT count(*) FROM shop_carrito) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_carrito)) AS distinct_rows,
    (SELECT count(*) FROM (SELECT DISTINCT id FROM shop_carrito)) AS distinct_ids,
    (SELECT count(*) FROM (SELECT id FROM shop_carrito GROUP BY id HAVING count(*) >= 2)) AS repeated_ids,
    (SELECT count(*) FROM (
        SELECT id FROM shop_carrito GROUP BY id
        HAVING count(DISTINCT estado_pago) + max(CASE WHEN estado_pago IS NULL THEN 1 ELSE 0 END) >= 2
    )) AS versioned_ids
