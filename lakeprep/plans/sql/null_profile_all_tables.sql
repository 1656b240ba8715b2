SELECT table_name, column_name, nulls, rows, round(100.0 * nulls / rows, 3) AS null_pct
FROM (
SELECT 'shop_carrito' AS table_name, column_name, nulls, (SELECT count(*) FROM shop_carrito) AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_carrito) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'shop_clientes' AS table_name, column_name, nulls, (SELECT count(*) FROM shop_clientes) AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_clientes) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'articulos' AS table_name, column_name, nulls, (SELECT count(*) FROM articulos) AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM articulos) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'campanias_gp' AS table_name, column_name, nulls, (SELECT count(*) FROM campanias_gp) AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM campanias_gp) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'shop_formapago' AS table_name, column_name, nulls, (SELECT count(*) FROM shop_formapago) AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_formapago) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'shop_carrito_estados' AS table_name, column_name, nulls, (SELECT count(*) FROM shop_carrito_estados) AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_carrito_estados) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL
SELECT 'shop_carrito_estados_pago' AS table_name, column_name, nulls, (SELECT count(*) FROM shop_carrito_estados_pago) AS rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_carrito_estados_pago) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
)
