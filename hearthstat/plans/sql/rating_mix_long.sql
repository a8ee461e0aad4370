SELECT policy_period, period_order, rating, 100 * avg((epc_band_score = band_score)::INT) AS pct
FROM (FROM periods, bands) LEFT JOIN register USING (policy_period, period_order) GROUP BY ALL
