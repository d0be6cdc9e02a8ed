SELECT * FROM bronze_detalles
