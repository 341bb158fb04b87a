-- SQL cannot drop columns by their content, so the usually sparse ones are named.
-- uses: clean_arrivals
SELECT * EXCLUDE (load_seq, arr_date, occup, entdepu, insnum) FROM clean_arrivals
