WITH placed AS (
    SELECT scheme, score,
           coalesce((SELECT arg_min(period_label, rule_id) FROM period_rules rules
                     WHERE rules.scheme = schemes.scheme
                       AND lodgement_year BETWEEN coalesce(first_year, 0) AND coalesce(last_year, 9999)),
                    'Other') AS period_label
    FROM scored, (SELECT DISTINCT scheme FROM period_rules) schemes
)
SELECT scheme, period_label, count(*) AS n_cert, avg(score) AS mean_epc, median(score) AS median_epc
FROM placed GROUP BY ALL
