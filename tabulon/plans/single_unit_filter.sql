-- Single-unit homes of the one-row-per-parcel extract.
SELECT * FROM __extract__
WHERE propertylandusetypeid IN (261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)
  AND bedroomcnt > 0 AND NOT isnan(bedroomcnt)
  AND bathroomcnt > 0 AND NOT isnan(bathroomcnt)
  AND calculatedfinishedsquarefeet > 400 AND NOT isnan(calculatedfinishedsquarefeet)
  AND (unitcnt IS NULL OR isnan(unitcnt) OR unitcnt <= 1)
