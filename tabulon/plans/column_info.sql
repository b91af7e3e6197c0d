-- Position, type name and present-value count of every property column.
SELECT CAST(0 AS INTEGER) AS position, 'id' AS "column", 'bigint' AS type, count_if(NOT (id IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(1 AS INTEGER) AS position, 'parcelid' AS "column", 'bigint' AS type, count_if(NOT (parcelid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'airconditioningtypeid' AS "column", 'int' AS type, count_if(NOT (airconditioningtypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'architecturalstyletypeid' AS "column", 'int' AS type, count_if(NOT (architecturalstyletypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'basementsqft' AS "column", 'double' AS type, count_if(NOT (basementsqft IS NULL OR isnan(basementsqft))) AS non_null FROM properties
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'bathroomcnt' AS "column", 'double' AS type, count_if(NOT (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'bedroomcnt' AS "column", 'double' AS type, count_if(NOT (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'buildingclasstypeid' AS "column", 'int' AS type, count_if(NOT (buildingclasstypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'buildingqualitytypeid' AS "column", 'double' AS type, count_if(NOT (buildingqualitytypeid IS NULL OR isnan(buildingqualitytypeid))) AS non_null FROM properties
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'calculatedbathnbr' AS "column", 'double' AS type, count_if(NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS non_null FROM properties
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'calculatedfinishedsquarefeet' AS "column", 'double' AS type, count_if(NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS non_null FROM properties
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'finishedsquarefeet12' AS "column", 'double' AS type, count_if(NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS non_null FROM properties
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'fips' AS "column", 'double' AS type, count_if(NOT (fips IS NULL OR isnan(fips))) AS non_null FROM properties
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'fireplacecnt' AS "column", 'double' AS type, count_if(NOT (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'fullbathcnt' AS "column", 'double' AS type, count_if(NOT (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'garagecarcnt' AS "column", 'double' AS type, count_if(NOT (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'heatingorsystemtypeid' AS "column", 'int' AS type, count_if(NOT (heatingorsystemtypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'latitude' AS "column", 'double' AS type, count_if(NOT (latitude IS NULL OR isnan(latitude))) AS non_null FROM properties
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'longitude' AS "column", 'double' AS type, count_if(NOT (longitude IS NULL OR isnan(longitude))) AS non_null FROM properties
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'lotsizesquarefeet' AS "column", 'double' AS type, count_if(NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS non_null FROM properties
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'poolcnt' AS "column", 'double' AS type, count_if(NOT (poolcnt IS NULL OR isnan(poolcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(21 AS INTEGER) AS position, 'propertycountylandusecode' AS "column", 'string' AS type, count_if(NOT (propertycountylandusecode IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(22 AS INTEGER) AS position, 'propertylandusetypeid' AS "column", 'int' AS type, count_if(NOT (propertylandusetypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(23 AS INTEGER) AS position, 'propertyzoningdesc' AS "column", 'string' AS type, count_if(NOT (propertyzoningdesc IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(24 AS INTEGER) AS position, 'rawcensustractandblock' AS "column", 'double' AS type, count_if(NOT (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS non_null FROM properties
UNION ALL
SELECT CAST(25 AS INTEGER) AS position, 'regionidcity' AS "column", 'double' AS type, count_if(NOT (regionidcity IS NULL OR isnan(regionidcity))) AS non_null FROM properties
UNION ALL
SELECT CAST(26 AS INTEGER) AS position, 'regionidcounty' AS "column", 'double' AS type, count_if(NOT (regionidcounty IS NULL OR isnan(regionidcounty))) AS non_null FROM properties
UNION ALL
SELECT CAST(27 AS INTEGER) AS position, 'regionidneighborhood' AS "column", 'double' AS type, count_if(NOT (regionidneighborhood IS NULL OR isnan(regionidneighborhood))) AS non_null FROM properties
UNION ALL
SELECT CAST(28 AS INTEGER) AS position, 'regionidzip' AS "column", 'double' AS type, count_if(NOT (regionidzip IS NULL OR isnan(regionidzip))) AS non_null FROM properties
UNION ALL
SELECT CAST(29 AS INTEGER) AS position, 'roomcnt' AS "column", 'double' AS type, count_if(NOT (roomcnt IS NULL OR isnan(roomcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(30 AS INTEGER) AS position, 'storytypeid' AS "column", 'int' AS type, count_if(NOT (storytypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(31 AS INTEGER) AS position, 'typeconstructiontypeid' AS "column", 'int' AS type, count_if(NOT (typeconstructiontypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT CAST(32 AS INTEGER) AS position, 'unitcnt' AS "column", 'double' AS type, count_if(NOT (unitcnt IS NULL OR isnan(unitcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(33 AS INTEGER) AS position, 'yearbuilt' AS "column", 'double' AS type, count_if(NOT (yearbuilt IS NULL OR isnan(yearbuilt))) AS non_null FROM properties
UNION ALL
SELECT CAST(34 AS INTEGER) AS position, 'numberofstories' AS "column", 'double' AS type, count_if(NOT (numberofstories IS NULL OR isnan(numberofstories))) AS non_null FROM properties
UNION ALL
SELECT CAST(35 AS INTEGER) AS position, 'structuretaxvaluedollarcnt' AS "column", 'double' AS type, count_if(NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(36 AS INTEGER) AS position, 'taxvaluedollarcnt' AS "column", 'double' AS type, count_if(NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(37 AS INTEGER) AS position, 'assessmentyear' AS "column", 'double' AS type, count_if(NOT (assessmentyear IS NULL OR isnan(assessmentyear))) AS non_null FROM properties
UNION ALL
SELECT CAST(38 AS INTEGER) AS position, 'landtaxvaluedollarcnt' AS "column", 'double' AS type, count_if(NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS non_null FROM properties
UNION ALL
SELECT CAST(39 AS INTEGER) AS position, 'taxamount' AS "column", 'double' AS type, count_if(NOT (taxamount IS NULL OR isnan(taxamount))) AS non_null FROM properties
UNION ALL
SELECT CAST(40 AS INTEGER) AS position, 'censustractandblock' AS "column", 'double' AS type, count_if(NOT (censustractandblock IS NULL OR isnan(censustractandblock))) AS non_null FROM properties
