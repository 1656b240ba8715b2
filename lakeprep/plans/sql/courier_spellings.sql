SELECT courier, count(raw) AS spellings, CAST(sum(rows) AS BIGINT) AS rows
FROM (
    SELECT upper(trim(courier, ' ')) AS courier, courier AS raw, count(*) AS rows
    FROM shop_carrito
    GROUP BY 1, 2
)
GROUP BY courier
