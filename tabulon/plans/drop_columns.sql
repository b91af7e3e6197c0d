-- Property records without the preparation's drop list.
SELECT id, parcelid, airconditioningtypeid, architecturalstyletypeid, basementsqft, bathroomcnt, bedroomcnt, buildingclasstypeid, calculatedbathnbr, calculatedfinishedsquarefeet, fips, fireplacecnt, fullbathcnt, garagecarcnt, latitude, longitude, lotsizesquarefeet, poolcnt, propertycountylandusecode, propertylandusetypeid, rawcensustractandblock, regionidcity, regionidcounty, regionidneighborhood, regionidzip, roomcnt, storytypeid, typeconstructiontypeid, yearbuilt, numberofstories, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount FROM properties
