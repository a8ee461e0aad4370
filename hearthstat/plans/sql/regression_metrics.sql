WITH dated AS (
    SELECT score, lodgement_year <= 2021 AS trains,
           avg(score) FILTER (trains) OVER () AS overall_mean,
           coalesce(avg(score) FILTER (trains AND property_type IS NOT NULL) OVER (PARTITION BY property_type),
                    overall_mean) AS type_mean,
           coalesce(avg(score) FILTER (trains AND construction_age_band IS NOT NULL)
                    OVER (PARTITION BY construction_age_band), overall_mean) AS age_mean
    FROM scored WHERE lodgement_year IS NOT NULL
), errors AS (
    SELECT model, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
           sqrt(avg(pow(score - predicted, 2)) FILTER (trains)) AS rmse_train,
           sqrt(avg(pow(score - predicted, 2)) FILTER (NOT trains)) AS rmse_test,
           avg(abs(score - predicted)) FILTER (NOT trains) AS mae_test,
           1 - pow(rmse_train, 2) / nullif(var_pop(score) FILTER (trains), 0) AS r2_train,
           1 - pow(rmse_test, 2) / nullif(var_pop(score) FILTER (NOT trains), 0) AS r2_test
    FROM (VALUES ('overall_mean'), ('type_mean'), ('age_mean')) models (model)
    LEFT JOIN (FROM dated UNPIVOT INCLUDE NULLS (predicted FOR model IN (overall_mean, type_mean, age_mean)))
    USING (model) GROUP BY model
)
SELECT * REPLACE (if(abs(r2_train) < 1e-9, 0, r2_train) AS r2_train, if(abs(r2_test) < 1e-9, 0, r2_test) AS r2_test),
       row_number() OVER (ORDER BY round(rmse_test, 11), model)::INT AS rank_no
FROM errors
