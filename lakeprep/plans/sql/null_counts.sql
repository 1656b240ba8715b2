SELECT column_name, nulls, (SELECT count(*) FROM shop_carrito) AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_carrito) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
