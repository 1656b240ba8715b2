SELECT estado_ShEst, estado_ShEstp, count(*) AS carts, round(100.0 * count(*) / sum(count(*)) OVER (), 3) AS pct
FROM wide GROUP BY estado_ShEst, estado_ShEstp
