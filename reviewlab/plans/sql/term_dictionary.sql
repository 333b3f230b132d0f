SELECT term, sum(count) AS count, count(*) AS entries FROM term_counts GROUP BY term
