-- The first received row of each city and race, if it is complete.
-- uses: census_cells
SELECT * FROM (SELECT DISTINCT ON (city, race, state_code) * FROM city_demographics ORDER BY load_seq)
WHERE load_seq NOT IN (SELECT load_seq FROM census_cells WHERE is_missing)
