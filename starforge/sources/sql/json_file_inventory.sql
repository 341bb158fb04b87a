-- uses: json_lines
SELECT
    dataset,
    source_file,
    count(*) FILTER (regexp_matches(line, '\S')) AS lines,
    count(record) AS records,
    ends_with(source_file, '.json') AS in_tree,
    regexp_full_match(
        source_file,
        if(dataset = 'log', 'log_data/[^/]*/[^/]*/[^/]*\.json', 'song_data/[^/]*/[^/]*/[^/]*/[^/]*\.json')
    ) AS in_pattern
FROM json_lines
GROUP BY dataset, source_file
