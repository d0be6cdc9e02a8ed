SELECT detalle_id, factura, tienda, subtotal, recibido
FROM typed_lines
WHERE factura IS NULL OR factura NOT IN (SELECT factura FROM typed_purchases WHERE factura IS NOT NULL)
