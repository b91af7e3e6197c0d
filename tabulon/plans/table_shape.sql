-- Row and column count of the property records.
SELECT count(*) AS n_rows, CAST(41 AS INTEGER) AS n_cols FROM properties
