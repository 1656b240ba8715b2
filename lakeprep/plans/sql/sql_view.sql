SELECT formapago, count(*) AS Usos
FROM wide
GROUP BY formapago
ORDER BY Usos DESC, formapago ASC NULLS LAST
LIMIT 5
