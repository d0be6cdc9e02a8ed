, j AS (SELECT c.periodo, d.oferta_id, d.subtotal FROM silver_compras c JOIN silver_detalles d ON c.factura = d.factura
        WHERE c.periodo IS NOT NULL)
SELECT periodo, count(*) AS lines, count(oferta_id) AS offer_lines, count(oferta_id) / count(*) AS offer_share,
       round(sum(CASE WHEN oferta_id IS NOT NULL THEN subtotal END), 2) AS offer_sales
FROM j GROUP BY periodo
