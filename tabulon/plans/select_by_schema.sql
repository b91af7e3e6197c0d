-- The numeric shopper columns.
SELECT customer_id, age, annual_income, spending_score FROM shoppers
