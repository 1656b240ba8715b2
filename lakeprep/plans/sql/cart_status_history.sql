, versions AS (
  SELECT id, estado_fecha, estado, estado_pago FROM shop_carrito WHERE estado_fecha IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, estado_fecha
    ORDER BY estado_pago DESC NULLS LAST, estado DESC NULLS LAST, fecha_pago DESC NULLS LAST, monto DESC NULLS LAST) = 1
), changes AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY estado_fecha)
  QUALIFY row_number() OVER w = 1
    OR estado IS DISTINCT FROM lag(estado) OVER w OR estado_pago IS DISTINCT FROM lag(estado_pago) OVER w
)
SELECT id, row_number() OVER w AS version, estado, estado_pago, estado_fecha AS valid_from, lead(estado_fecha) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY id ORDER BY estado_fecha)
