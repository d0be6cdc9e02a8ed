SELECT periodo,
       count(*) FILTER (WHERE estado = 1) AS status_1, count(*) FILTER (WHERE estado = 2) AS status_2,
       count(*) FILTER (WHERE estado = 3) AS status_3, count(*) FILTER (WHERE estado = 4) AS status_4,
       count(*) FILTER (WHERE estado = 5) AS status_5,
       count(*) FILTER (WHERE estado IS NOT NULL AND estado NOT IN (1, 2, 3, 4, 5)) AS status_other,
       count(*) FILTER (WHERE estado IS NULL) AS status_null,
       count(*) FILTER (WHERE estado = 5) / count(*) AS shipped_share
FROM silver_compras GROUP BY periodo
