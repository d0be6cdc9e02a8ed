, m AS (SELECT periodo, count(DISTINCT factura) AS n FROM fact GROUP BY periodo)
SELECT f.periodo, f.metodo_pago, count(DISTINCT f.factura) AS invoices, round(sum(f.subtotal), 2) AS sales,
       count(DISTINCT f.factura) / any_value(m.n) AS share
FROM fact f LEFT JOIN m ON f.periodo IS NOT DISTINCT FROM m.periodo
GROUP BY f.periodo, f.metodo_pago
