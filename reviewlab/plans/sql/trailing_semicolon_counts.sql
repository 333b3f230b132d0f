SELECT dataset,
       count(*) AS rows,
       count(*) FILTER (WHERE input LIKE '%;') AS ending,
       count(*) FILTER (WHERE input LIKE '%;;') AS multiple,
       count(*) FILTER (WHERE input IS NULL) AS null_input
FROM reviews
GROUP BY dataset
