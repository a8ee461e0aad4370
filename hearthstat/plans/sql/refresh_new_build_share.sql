WITH all_versions AS (
    SELECT local_authority, lodgement_year, transaction_type,
           lmk_key IN (SELECT lmk_key FROM certificate_feed) AS changed,
           lmk_key NOT IN (SELECT lmk_key FROM certificate_feed) AS is_current
    FROM register
    UNION ALL
    SELECT local_authority, lodgement_year, transaction_type, true, true FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY lmk_key ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT local_authority, lodgement_year, count(*) FILTER (is_current) AS n_cert,
       count(*) FILTER (
           is_current AND regexp_full_match(lower(transaction_type), '[\s\pZ]*new dwelling[\s\pZ]*')) AS n_new,
       n_new / n_cert AS new_build_share, bool_or(changed) AS touched
FROM all_versions WHERE local_authority IS NOT NULL AND lodgement_year IS NOT NULL
GROUP BY local_authority, lodgement_year HAVING n_cert > 0
