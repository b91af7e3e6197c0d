-- Gender replaced by an exact is_female flag.
SELECT customer_id, age, annual_income, spending_score, coalesce(gender = 'Female', false) AS is_female FROM shoppers
