-- Total sales per distinct stored brew date text, oldest first.
SELECT brew_date, sum(total_sales) AS total_sales, CAST(count(*) AS BIGINT) AS n_rows
FROM brew_batches GROUP BY brew_date ORDER BY brew_date ASC NULLS FIRST
