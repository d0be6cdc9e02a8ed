, sz AS (SELECT factura, count(*) AS size FROM fact WHERE factura IS NOT NULL GROUP BY factura)
SELECT f.tipo_compra, sz.size, count(DISTINCT f.factura) AS invoices, round(sum(f.subtotal), 2) AS sales
FROM fact f JOIN sz ON f.factura = sz.factura
GROUP BY f.tipo_compra, sz.size
