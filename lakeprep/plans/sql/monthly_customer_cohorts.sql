SELECT cohort, CAST(date_diff('month', cohort, month) AS BIGINT) AS months_after, count(*) AS customers
FROM (
    SELECT id_cliente, month, min(month) OVER (PARTITION BY id_cliente) AS cohort
    FROM (
        SELECT DISTINCT id_cliente, CAST(date_trunc('month', fecha) AS DATE) AS month
        FROM paid WHERE id_ShCli IS NOT NULL AND fecha IS NOT NULL
    )
)
GROUP BY 1, 2
