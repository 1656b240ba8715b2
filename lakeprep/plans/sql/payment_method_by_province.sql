SELECT provincia, formapago, count(*) AS carts, count(*) FILTER (WHERE estado_ShEstp = 'Pago') AS paid
FROM wide GROUP BY provincia, formapago
