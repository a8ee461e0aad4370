WITH steps AS (
    SELECT co2 / area AS threshold, count(*) FILTER (score < 69) AS positives, count(*) - positives AS negatives
    FROM scored WHERE area BETWEEN 20 AND 1000 AND co2 BETWEEN 0 AND 30 GROUP BY threshold
    UNION ALL
    SELECT NULL, 0, 0
)
SELECT row_number() OVER falling - 1 AS point_no, threshold,
       (sum(positives) OVER falling)::BIGINT AS tp, (sum(negatives) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(positives) OVER (), 0) AS tpr, fp / nullif(sum(negatives) OVER (), 0) AS fpr
FROM steps WINDOW falling AS (ORDER BY threshold DESC NULLS FIRST)
