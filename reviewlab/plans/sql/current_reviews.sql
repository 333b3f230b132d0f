-- helper view body: the latest version of every review, trailing ';' run removed
SELECT review_id, regexp_replace(input, ';+$', '') AS text, dataset, venue_id, posted_at, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
WHERE rn = 1
