-- uses: dm_risque
-- The risk mart with one row per client and column.
FROM (SELECT sk_id_curr, target AS label, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM dm_risque)
UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (sk_id_curr, label)))
