, g AS (SELECT periodo, departamento, count(DISTINCT factura) AS invoices, CAST(sum(unidades) AS BIGINT) AS units,
               sum(subtotal) AS s FROM fact GROUP BY periodo, departamento)
SELECT periodo, departamento, invoices, units, round(s, 2) AS sales,
       CASE WHEN sum(s) OVER (PARTITION BY periodo) <> 0 THEN s / sum(s) OVER (PARTITION BY periodo) END AS share
FROM g
