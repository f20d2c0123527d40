SELECT article_id, url, make_timestamp(epoch_us(landed_at)) AS landed_at,
       lower(concat(title, ' ', description, ' ', content)) AS search_text,
       coalesce(try_cast(regexp_extract(
           run_timestamp_utc,
           '^(\d{4}-\d\d-\d\d)([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$',
           1) AS DATE), DATE '2026-03-15') AS date_key
FROM news_articles
