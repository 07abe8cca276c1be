SELECT c.country_name, c.m49_code, l.year, l.value AS arable_land_1000_ha, round(l.value / 1000, 3) AS arable_land_mha,
       l.unit, l.flag
FROM land_use l JOIN country_codes c ON TRY_CAST(regexp_replace(l.area_code_m49, '^''', '') AS INTEGER) = c.m49_code
WHERE lower(trim(l.element)) = 'area' AND l.item = 'Arable land' AND l.year >= 1990 AND l.value IS NOT NULL
