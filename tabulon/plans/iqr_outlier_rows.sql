-- Shoppers whose annual income is strictly above the upper IQR fence.
WITH v AS (SELECT annual_income AS x FROM shoppers WHERE annual_income IS NOT NULL AND NOT isnan(annual_income)),
     f AS (SELECT quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS fence FROM v)
SELECT s.* FROM shoppers s, f WHERE NOT isnan(s.annual_income) AND s.annual_income > f.fence
