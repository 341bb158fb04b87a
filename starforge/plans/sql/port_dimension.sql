-- uses: port_entries
SELECT DISTINCT port_code, city, state FROM port_entries
