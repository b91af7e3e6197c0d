-- z-scores of shopper measures with the population standard deviation.
WITH s AS (
    SELECT avg(age) AS am, stddev_pop(age) AS asd,
           avg(CASE WHEN NOT isnan(annual_income) THEN annual_income END) AS im,
           stddev_pop(CASE WHEN NOT isnan(annual_income) THEN annual_income END) AS isd,
           avg(spending_score) AS sm, stddev_pop(spending_score) AS ssd
    FROM shoppers
)
SELECT customer_id, gender,
       (age - am) / CASE WHEN asd = 0 THEN 1 ELSE asd END AS age,
       (CASE WHEN NOT isnan(annual_income) THEN annual_income END - im) / CASE WHEN isd = 0 THEN 1 ELSE isd END AS annual_income,
       (spending_score - sm) / CASE WHEN ssd = 0 THEN 1 ELSE ssd END AS spending_score
FROM shoppers, s
