-- Property records projected to a feature subset.
SELECT id, parcelid, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt FROM properties
