-- Exact, linearly interpolated quartiles of annual income.
WITH v AS (SELECT annual_income AS x FROM shoppers WHERE annual_income IS NOT NULL AND NOT isnan(annual_income))
SELECT CAST(unnest([0.25, 0.5, 0.75]) AS DOUBLE) AS q, unnest(quantile_cont(x, [0.25, 0.5, 0.75])) AS value FROM v
