-- Min-max scaled shopper measures (fit and apply on the whole table).
WITH s AS (
    SELECT min(age) AS a0, max(age) AS a1,
           min(CASE WHEN NOT isnan(annual_income) THEN annual_income END) AS i0,
           max(CASE WHEN NOT isnan(annual_income) THEN annual_income END) AS i1,
           min(spending_score) AS s0, max(spending_score) AS s1
    FROM shoppers
)
SELECT customer_id, gender,
       (age - a0) / CASE WHEN a1 - a0 = 0 THEN 1 ELSE a1 - a0 END AS age,
       (CASE WHEN NOT isnan(annual_income) THEN annual_income END - i0) / CASE WHEN i1 - i0 = 0 THEN 1 ELSE i1 - i0 END AS annual_income,
       (spending_score - s0) / CASE WHEN s1 - s0 = 0 THEN 1 ELSE s1 - s0 END AS spending_score
FROM shoppers, s
