SELECT campania, count(*) AS carts,
       count(*) FILTER (WHERE estado_ShEstp = 'Pago') AS paid,
       round(100.0 * count(*) FILTER (WHERE estado_ShEstp = 'Pago') / count(*), 3) AS paid_pct,
       CAST(round(sum(CAST(monto_DLS AS DECIMAL(28, 6))) FILTER (WHERE estado_ShEstp = 'Pago'), 3) AS DOUBLE) AS paid_usd
FROM wide GROUP BY campania
