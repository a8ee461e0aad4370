WITH fates AS (
    SELECT CASE
        WHEN (local_authority_label IN (SELECT authority_name FROM authorities WHERE in_study)) IS NOT TRUE THEN 1
        WHEN (isfinite(score) AND isfinite(potential_energy_efficiency) AND efficiency_gap >= 0) IS NOT TRUE THEN 2
        WHEN (area BETWEEN 20 AND 1000) IS NOT TRUE THEN 3
        WHEN (co2 BETWEEN 0 AND 30) IS NOT TRUE THEN 4
        WHEN score NOT BETWEEN 1 AND 100 THEN 5
        WHEN potential_energy_efficiency NOT BETWEEN 1 AND 100 THEN 6
        ELSE 7 END AS failed_step
    FROM register
)
SELECT step_no, rule_name,
       (SELECT count(*) FROM fates WHERE failed_step >= step_no) AS rows_in,
       (SELECT count(*) FROM fates WHERE failed_step = step_no) AS rows_dropped,
       (SELECT count(*) FROM fates WHERE failed_step > step_no) AS rows_out
FROM (VALUES (1, 'region'), (2, 'gap'), (3, 'floor_area'), (4, 'co2'), (5, 'current_score'), (6, 'potential_score'))
     steps (step_no, rule_name)
