SELECT venta_id, factura, tipo_compra, periodo, estado FROM silver_compras
WHERE factura IS NULL OR factura NOT IN (SELECT factura FROM silver_detalles WHERE factura IS NOT NULL)
