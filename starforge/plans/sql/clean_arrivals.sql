-- The first received row of each arrival record.
-- uses: dated_arrivals
SELECT DISTINCT ON (cicid) * FROM dated_arrivals WHERE cicid IS NOT NULL ORDER BY load_seq
