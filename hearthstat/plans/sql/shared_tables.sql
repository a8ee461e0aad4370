-- Derived tables that several statements use.
WITH periods (policy_period, period_order, first_year, last_year) AS (
    VALUES ('Pre-GreenDeal', 1, 2008, 2012), ('GreenDeal-ECO1', 2, 2013, 2015), ('ECO2', 3, 2016, 2018),
           ('MEES', 4, 2019, 2020), ('Post-Strategy', 5, 2021, 2025)
), bands (rating, band_score) AS (
    VALUES ('A', 7), ('B', 6), ('C', 5), ('D', 4), ('E', 3), ('F', 2), ('G', 1)
), register AS (
    SELECT dated.*, policy_period, period_order, band_score AS epc_band_score
    FROM (
        SELECT *,
               current_energy_efficiency AS score, co2_emissions_current AS co2, total_floor_area AS area,
               potential_energy_efficiency - current_energy_efficiency AS efficiency_gap,
               CASE WHEN regexp_full_match(lodgement_date, '\d{4}-\d\d-\d\d') AND lodgement_date >= '0001'
                    THEN try_cast(lodgement_date AS DATE) END AS lodged,
               year(lodged)::INT AS lodgement_year
        FROM certificates
    ) dated
    LEFT JOIN periods ON lodgement_year BETWEEN first_year AND last_year
    LEFT JOIN bands ON rating = current_energy_rating
), deliveries AS (
    SELECT *,
           current_energy_efficiency AS score, co2_emissions_current AS co2, total_floor_area AS area,
           CASE WHEN regexp_full_match(lodgement_date, '\d{4}-\d\d-\d\d') AND lodgement_date >= '0001'
                THEN try_cast(lodgement_date AS DATE) END AS lodged,
           year(lodged)::INT AS lodgement_year
    FROM certificate_feed
), labelled AS (
    SELECT trimmed.*,
           coalesce(fuels.standard_label, 'other') AS main_fuel_std,
           coalesce(tenures.standard_label, 'Unknown') AS tenure_std,
           coalesce(ages.standard_label, age_text, 'Unknown') AS age_band_std
    FROM (SELECT *, regexp_replace(construction_age_band, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS age_text
          FROM register) trimmed
    LEFT JOIN fuel_labels fuels ON fuels.raw_label = main_fuel
    LEFT JOIN tenure_labels tenures ON tenures.raw_label = tenure
    LEFT JOIN age_labels ages ON ages.raw_label = age_text
), scored AS (
    SELECT * FROM labelled WHERE score BETWEEN 1 AND 100
), cleaned AS (
    SELECT lmk_key, building_reference_number, postcode, local_authority, local_authority_label,
           lodged AS lodgement_date, current_energy_rating, current_energy_efficiency, potential_energy_rating,
           potential_energy_efficiency, energy_consumption_current, co2_emissions_current, total_floor_area,
           property_type, built_form, construction_age_band, main_fuel, mains_gas_flag, tenure, transaction_type,
           number_habitable_rooms, number_heated_rooms, floor_height, mechanical_ventilation, main_heating_controls,
           lodgement_year, main_fuel_std, tenure_std, age_band_std, efficiency_gap, epc_band_score,
           mains_gas_flag IS NOT DISTINCT FROM 'Y' AS has_mains_gas,
           main_fuel_std = 'electricity' AS is_electric_heat,
           score < 69 AS below_c
    FROM labelled
    WHERE local_authority_label IN (SELECT authority_name FROM authorities WHERE in_study)
      AND isfinite(score) AND isfinite(potential_energy_efficiency) AND potential_energy_efficiency >= score
      AND area BETWEEN 20 AND 1000 AND co2 BETWEEN 0 AND 30
), model_table AS (
    SELECT cleaned.* EXCLUDE (floor_height, main_heating_controls) REPLACE (
               coalesce(construction_age_band, 'Unknown') AS construction_age_band,
               coalesce(main_fuel, 'Unknown') AS main_fuel,
               coalesce(built_form, 'Unknown') AS built_form,
               coalesce(mains_gas_flag, 'Unknown') AS mains_gas_flag,
               coalesce(mechanical_ventilation, 'Unknown') AS mechanical_ventilation,
               coalesce(tenure, 'Unknown') AS tenure,
               coalesce(nullif(number_habitable_rooms, 'NaN'),
                        (SELECT median(nullif(number_habitable_rooms, 'NaN')) FROM cleaned)) AS number_habitable_rooms,
               coalesce(nullif(number_heated_rooms, 'NaN'),
                        (SELECT median(nullif(number_heated_rooms, 'NaN')) FROM cleaned)) AS number_heated_rooms),
           coalesce(isnan(cleaned.number_habitable_rooms), true)::INT AS number_habitable_rooms_missing,
           coalesce(isnan(cleaned.number_heated_rooms), true)::INT AS number_heated_rooms_missing,
           (cleaned.mains_gas_flag IS NULL)::INT AS mains_gas_flag_missing,
           (cleaned.mechanical_ventilation IS NULL)::INT AS mechanical_ventilation_missing,
           (cleaned.tenure IS NULL)::INT AS tenure_missing,
           ln(total_floor_area) AS log_floor_area,
           policy_period,
           CASE WHEN local_authority IS NOT NULL AND lodgement_year IS NOT NULL THEN
               avg(regexp_full_match(lower(coalesce(transaction_type, '')), '[\s\pZ]*new dwelling[\s\pZ]*')::INT)
               OVER (PARTITION BY local_authority, lodgement_year) END AS new_build_share
    FROM cleaned LEFT JOIN periods ON lodgement_year BETWEEN first_year AND last_year
    WHERE current_energy_efficiency BETWEEN 1 AND 100 AND potential_energy_efficiency BETWEEN 1 AND 100
), broad_age_groups (age_group, age_order, official, last_year) AS (
    VALUES ('Pre-1900', 1, 'before 1900', 1899), ('1900-1929', 2, '1900-1929', 1929),
           ('1930-1949', 3, '1930-1949', 1949), ('1950-1966', 4, '1950-1966', 1966),
           ('1967-1975', 5, '1967-1975', 1975), ('1976-1990', 6, '1976-1982|1983-1990', 1990),
           ('1991-2002', 7, '1991-1995|1996-2002', 2002),
           ('2003 onwards', 8, '2003-2006|2007-2011|2012-2021|2022 onwards', 'infinity'::DOUBLE)
), broadly_aged AS (
    SELECT *, (
        SELECT min(age_order) FROM broad_age_groups
        WHERE (contains(age_band_std, 'England and Wales') AND regexp_matches(age_band_std, official))
           OR (regexp_full_match(age_band_std, '[0-9]+') AND try_cast(age_band_std AS DOUBLE) <= last_year)
    ) AS age_order
    FROM labelled
), csv_lines AS (
    SELECT archive_name,
           [lower(trim(name, '"' || chr(65279))) FOR name IN string_split(header_line, ',')] AS names,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
           [CASE WHEN field NOT IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') THEN field END
            FOR field IN fields] AS texts,
           [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN try_cast(field AS DOUBLE) END
            FOR field IN fields] AS numbers,
           CASE WHEN line_text = '' THEN 'empty'
                WHEN header_line IS NULL THEN 'no_header'
                WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'malformed'
                WHEN len(fields) <> len(names) THEN 'malformed'
                ELSE 'loaded' END AS outcome
    FROM archive_lines LEFT JOIN archive_listing USING (archive_name)
)
