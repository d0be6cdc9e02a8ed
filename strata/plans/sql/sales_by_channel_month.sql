SELECT periodo, tipo_compra, count(DISTINCT factura) AS invoices, round(sum(subtotal), 2) AS sales,
       CASE WHEN count(DISTINCT factura) > 0 THEN sum(subtotal) / count(DISTINCT factura) END AS avg_ticket
FROM fact GROUP BY periodo, tipo_compra
