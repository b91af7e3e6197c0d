-- Distance of annual income above its upper IQR fence, 0 below, NULL when missing.
WITH v AS (SELECT annual_income AS x FROM shoppers WHERE annual_income IS NOT NULL AND NOT isnan(annual_income)),
     f AS (SELECT quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS fence FROM v)
SELECT customer_id, annual_income,
       CASE WHEN annual_income IS NOT NULL AND NOT isnan(annual_income) THEN greatest(annual_income - fence, 0.0) END AS annual_income_outliers
FROM shoppers, f
