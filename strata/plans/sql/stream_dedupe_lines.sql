, t AS (SELECT CASE WHEN regexp_full_match(trim(detalle_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(detalle_id) AS INTEGER) END AS id,
               factura, categoria, subcategoria, producto, unidades, precio_unitario, oferta_id, archivo,
               timezone('UTC', recibido) AS recibido
        FROM detalles_tienda),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY recibido ASC NULLS FIRST, factura ASC NULLS FIRST,
                                   categoria ASC NULLS FIRST, subcategoria ASC NULLS FIRST, producto ASC NULLS FIRST,
                                   unidades ASC NULLS FIRST, precio_unitario ASC NULLS FIRST,
                                   oferta_id ASC NULLS FIRST, archivo ASC NULLS FIRST) AS rn
      FROM t WHERE id IS NOT NULL)
SELECT id AS detalle_id, factura, categoria, subcategoria, producto, unidades, precio_unitario, oferta_id, archivo,
       recibido
FROM r WHERE rn = 1
