WITH labels AS (
    SELECT DISTINCT local_authority_label FROM broadly_aged
    WHERE local_authority_label IS NOT NULL AND age_order IS NOT NULL
)
SELECT local_authority_label, age_group, count(lmk_key) AS n_cert,
       count(lmk_key) / sum(count(lmk_key)) OVER (PARTITION BY local_authority_label) AS share
FROM (FROM broad_age_groups, labels) LEFT JOIN broadly_aged USING (local_authority_label, age_order)
GROUP BY local_authority_label, age_group
