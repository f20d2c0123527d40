-- uses: sightings
SELECT source_order AS record_id, date_key, published_at, duration_seconds FROM sightings
