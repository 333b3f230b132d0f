-- over a final label table registered as "labels_final"
SELECT target, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM labels_final WHERE target IS NOT NULL GROUP BY target
