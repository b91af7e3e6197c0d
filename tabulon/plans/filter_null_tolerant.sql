-- Homes with bedrooms, bathrooms, at most one unit (or unknown) and over 400 square feet.
SELECT * FROM properties
WHERE bedroomcnt > 0 AND NOT isnan(bedroomcnt)
  AND bathroomcnt > 0 AND NOT isnan(bathroomcnt)
  AND calculatedfinishedsquarefeet > 400 AND NOT isnan(calculatedfinishedsquarefeet)
  AND (unitcnt IS NULL OR isnan(unitcnt) OR unitcnt <= 1)
