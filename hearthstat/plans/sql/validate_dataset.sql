WITH both_datasets AS (
    SELECT 'raw' AS dataset, lmk_key, lodgement_year, score, co2, area FROM register
    UNION ALL
    SELECT 'model', lmk_key, lodgement_year, current_energy_efficiency, co2_emissions_current, total_floor_area
    FROM model_table
), counts AS (
    SELECT dataset, count(lmk_key) AS n_rows,
           count(lmk_key) FILTER (lodgement_year NOT BETWEEN 2008 AND 2025) AS year_range,
           count(lmk_key) FILTER ((score BETWEEN 1 AND 100) IS NOT TRUE) AS efficiency_bounds,
           count(lmk_key) FILTER ((co2 BETWEEN 0 AND 30) IS NOT TRUE) AS co2_bounds,
           count(lmk_key) FILTER ((area BETWEEN 20 AND 1000) IS NOT TRUE) AS floor_area_bounds
    FROM (VALUES ('raw'), ('model')) datasets (dataset) LEFT JOIN both_datasets USING (dataset) GROUP BY ALL
)
SELECT dataset, check_name, n_rows, violations, violations = 0 AS passed,
       max(violations) OVER (PARTITION BY dataset) = 0 AS dataset_ok
FROM counts UNPIVOT (violations FOR check_name IN (year_range, efficiency_bounds, co2_bounds, floor_area_bounds))
