, l AS (SELECT t.* FROM typed_lines t
        WHERE t.detalle_id IS NOT NULL AND t.producto IN (SELECT producto FROM silver_productos)
          AND t.factura IN (SELECT factura FROM silver_compras WHERE factura IS NOT NULL))
SELECT tienda, count(*) AS lines, CAST(sum(unidades) AS BIGINT) AS units,
       round(sum(CAST(unidades AS DOUBLE) * precio_unitario), 2) AS sales, count(DISTINCT factura) AS invoices
FROM l GROUP BY tienda
