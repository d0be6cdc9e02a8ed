, r AS (SELECT cliente_id, num_documento, tipo_documento, lpad(documento_text, 8, '0') AS cut_doc,
               row_number() OVER (PARTITION BY cliente_id
                                  ORDER BY fecha_orden DESC NULLS LAST, venta_id DESC NULLS LAST,
                                           nombre_completo ASC NULLS LAST, tipo_cliente ASC NULLS LAST,
                                           num_documento ASC NULLS LAST) AS rn
        FROM typed_purchases WHERE cliente_id IS NOT NULL),
c AS (SELECT cliente_id, num_documento, tipo_documento, cut_doc,
             CASE WHEN length(cut_doc) = 8 THEN 'DNI'
                  WHEN length(cut_doc) = 11 AND substr(cut_doc, 1, 2) = '10' THEN 'RUC10'
                  WHEN length(cut_doc) = 11 AND substr(cut_doc, 1, 2) = '20' THEN 'RUC20' END AS cut_type
      FROM r WHERE rn = 1)
SELECT cliente_id, cut_doc AS num_documento, cut_type AS tipo_documento,
       NOT (cut_doc IS NOT DISTINCT FROM num_documento AND cut_type IS NOT DISTINCT FROM tipo_documento) AS changed
FROM c
