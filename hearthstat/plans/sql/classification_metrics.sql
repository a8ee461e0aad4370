WITH models (model, cutoff) AS (
    VALUES ('energy_consumption_current', 220), ('co2_emiss_curr_per_floor_area', 40), ('co2_emissions_current', 3)
), outputs AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY x) + (count(*) OVER (PARTITION BY model, x) - 1) / 2 AS midrank
    FROM (SELECT score < 69 AS positive, energy_consumption_current, co2_emiss_curr_per_floor_area,
                 co2_emissions_current
          FROM scored) UNPIVOT (x FOR model IN (* EXCLUDE (positive)))
    WHERE isfinite(x)
), counts AS (
    SELECT model,
           count(*) FILTER (positive AND x > cutoff) AS tp, count(*) FILTER (NOT positive AND x > cutoff) AS fp,
           count(*) FILTER (positive AND x <= cutoff) AS fn, count(*) FILTER (NOT positive AND x <= cutoff) AS tn,
           (sum(midrank) FILTER (positive) - (tp + fn) * (tp + fn + 1) / 2)
           / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
    FROM models LEFT JOIN outputs USING (model) GROUP BY model
)
SELECT model, tp, fp, fn, tn,
       (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       roc_auc, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model)::INT AS rank_no
FROM counts
