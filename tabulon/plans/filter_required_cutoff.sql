-- Transactions with a logerror on or before 2017-12-31.
SELECT * FROM predictions
WHERE logerror IS NOT NULL AND NOT isnan(logerror) AND transactiondate <= DATE '2017-12-31'
