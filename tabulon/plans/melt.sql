-- Three shopper measures as (variable, value) rows.
SELECT 'age' AS variable, CAST(age AS DOUBLE) AS value FROM shoppers
UNION ALL SELECT 'spending_score', CAST(spending_score AS DOUBLE) FROM shoppers
UNION ALL SELECT 'annual_income', annual_income FROM shoppers
