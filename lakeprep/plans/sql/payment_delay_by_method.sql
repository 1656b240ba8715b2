SELECT formapago, count(*) AS carts,
       round(avg(date_diff('day', fecha, fecha_pago)), 3) AS avg_days,
       CAST(min(date_diff('day', fecha, fecha_pago)) AS BIGINT) AS min_days,
       CAST(max(date_diff('day', fecha, fecha_pago)) AS BIGINT) AS max_days
FROM (SELECT DISTINCT ON (id) * FROM paid WHERE fecha IS NOT NULL AND fecha_pago IS NOT NULL
      ORDER BY id, fecha_pago DESC, fecha DESC, formapago DESC NULLS LAST)
GROUP BY formapago
