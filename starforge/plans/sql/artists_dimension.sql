SELECT DISTINCT ON (artist_id)
    artist_id, artist_name AS name, artist_location AS location,
    if(isnan(artist_latitude), NULL, artist_latitude) AS latitude,
    if(isnan(artist_longitude), NULL, artist_longitude) AS longitude
FROM song_catalog
WHERE artist_id IS NOT NULL
ORDER BY source_file
