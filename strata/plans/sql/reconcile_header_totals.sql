, h AS (SELECT venta_id, factura,
               CASE WHEN regexp_full_match(trim(subtotal_texto), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN TRY_CAST(trim(subtotal_texto) AS DOUBLE) END AS header_total
        FROM typed_purchases WHERE tipo_compra = 'Presencial' AND factura IS NOT NULL),
t AS (SELECT factura, sum(subtotal) AS lines_total FROM silver_detalles WHERE factura IS NOT NULL GROUP BY factura)
SELECT h.venta_id, h.factura, h.header_total, t.lines_total, h.header_total - t.lines_total AS difference
FROM h LEFT JOIN t ON h.factura = t.factura
WHERE h.header_total IS NULL OR t.lines_total IS NULL OR abs(h.header_total - t.lines_total) > 0.005
