-- Shoppers with no missing value.
SELECT * FROM shoppers
WHERE customer_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
  AND annual_income IS NOT NULL AND NOT isnan(annual_income) AND spending_score IS NOT NULL
