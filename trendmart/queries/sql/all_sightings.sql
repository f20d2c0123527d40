-- The raw sightings of both video feeds, with the feed in place of the source order.
-- uses: record_sightings=raw_sightings, file_sightings
SELECT * REPLACE ('records' AS source_order) FROM record_sightings
UNION ALL BY NAME
SELECT * REPLACE ('files' AS source_order) FROM file_sightings
