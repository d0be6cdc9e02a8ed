SELECT tipo_compra, grupo_dias_envio, count(*) AS purchases, avg(dias_envio) AS avg_days
FROM silver_compras GROUP BY tipo_compra, grupo_dias_envio
