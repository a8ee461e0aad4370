SELECT *, 'kept' AS change_kind, NULL::BIGINT AS delivery_id
FROM certificates WHERE lmk_key NOT IN (SELECT lmk_key FROM certificate_feed)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at),
       CASE WHEN lmk_key IN (SELECT lmk_key FROM certificates) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM certificate_feed
QUALIFY row_number() OVER (PARTITION BY lmk_key ORDER BY received_at DESC, delivery_id DESC) = 1
