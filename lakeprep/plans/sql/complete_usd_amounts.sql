, latest AS (
  SELECT id, CAST(epoch_ms(fecha_unix * 1000) AS DATE) AS fecha, monto, monto_DLS AS usd FROM shop_carrito
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY estado_fecha DESC NULLS LAST, estado_pago DESC NULLS LAST,
    estado DESC NULLS LAST, fecha_pago DESC NULLS LAST, monto DESC NULLS LAST, id_cliente DESC NULLS LAST,
    id_articulo_ppal DESC NULLS LAST, id_campania DESC NULLS LAST, id_fpago DESC NULLS LAST, monto_DLS DESC NULLS LAST,
    cantidad DESC NULLS LAST, fecha_unix DESC NULLS LAST) = 1
), rates AS (
  SELECT fecha AS dia, quantile_cont(monto / usd, 0.5) AS cambio FROM latest
  WHERE fecha IS NOT NULL AND monto > 0 AND usd > 0 AND isfinite(monto) AND isfinite(usd) GROUP BY fecha
)
SELECT id, fecha, monto, cambio, monto / cambio AS usd_est
FROM (FROM latest WHERE usd IS NULL AND monto IS NOT NULL) ASOF LEFT JOIN rates ON fecha >= dia
