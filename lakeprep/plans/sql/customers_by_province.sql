SELECT provincia, count(DISTINCT id) AS customers, count(*) AS rows FROM customers GROUP BY provincia
