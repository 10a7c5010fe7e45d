SELECT row_id,
       if(list_contains(${null_markers}, COLUMNS(* EXCLUDE (row_id))),
          NULL, COLUMNS(* EXCLUDE (row_id)))
FROM ${clean_log}
