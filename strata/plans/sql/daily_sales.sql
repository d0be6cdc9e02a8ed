SELECT fecha_orden, tipo_compra, count(DISTINCT factura) AS invoices, count(*) AS lines,
       CAST(sum(unidades) AS BIGINT) AS units, round(sum(subtotal), 2) AS sales
FROM fact GROUP BY fecha_orden, tipo_compra
