WITH calls AS (SELECT DISTINCT * FROM annotation_log),
parsed AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(response)
                 THEN json_extract_string(response, '$.choices[0].message.content') END AS content
  FROM calls
),
tok AS (
  SELECT *, regexp_extract(content, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*([^\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+)', 1) AS first_token
  FROM parsed
),
rated AS (
  SELECT *, CASE WHEN regexp_full_match(first_token, '[+-]?[0-9]+') THEN TRY_CAST(first_token AS INTEGER) END AS rating
  FROM tok
),
best AS (
  SELECT review_id, annotator, rating, requested_at,
         row_number() OVER (PARTITION BY review_id, annotator ORDER BY requested_at DESC, call_id DESC) AS rn
  FROM rated WHERE rating IS NOT NULL
),
n AS (SELECT review_id, annotator, count(DISTINCT call_id) AS calls FROM calls GROUP BY ALL)
SELECT b.review_id, b.annotator, b.rating, b.requested_at AS rated_at, n.calls
FROM best b JOIN n USING (review_id, annotator)
WHERE rn = 1
