SELECT periodo, count(DISTINCT factura) AS total_invoices, round(sum(subtotal), 2) AS total_sales
FROM fact WHERE estado = 5 GROUP BY periodo ORDER BY periodo NULLS FIRST
