-- First five property records by id.
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, *
FROM properties ORDER BY id LIMIT 5
