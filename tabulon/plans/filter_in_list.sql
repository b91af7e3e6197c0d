-- Property records with a single-unit land-use code.
SELECT * FROM properties WHERE propertylandusetypeid IN (261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)
