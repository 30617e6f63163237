SELECT row_id, source_entity, nullif(COLUMNS(* EXCLUDE (row_id, source_entity)), '') AS '\0' FROM bronze_customer
