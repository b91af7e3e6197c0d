-- Missing count and fraction per property column, ranked by count then position.
WITH per_column AS (
SELECT 0 AS pos, 'id' AS "column", count_if((id IS NULL)) AS count, count_if((id IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 1 AS pos, 'parcelid' AS "column", count_if((parcelid IS NULL)) AS count, count_if((parcelid IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 2 AS pos, 'airconditioningtypeid' AS "column", count_if((airconditioningtypeid IS NULL)) AS count, count_if((airconditioningtypeid IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 3 AS pos, 'architecturalstyletypeid' AS "column", count_if((architecturalstyletypeid IS NULL)) AS count, count_if((architecturalstyletypeid IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 4 AS pos, 'basementsqft' AS "column", count_if((basementsqft IS NULL OR isnan(basementsqft))) AS count, count_if((basementsqft IS NULL OR isnan(basementsqft))) / count(*) AS percent FROM properties
UNION ALL
SELECT 5 AS pos, 'bathroomcnt' AS "column", count_if((bathroomcnt IS NULL OR isnan(bathroomcnt))) AS count, count_if((bathroomcnt IS NULL OR isnan(bathroomcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 6 AS pos, 'bedroomcnt' AS "column", count_if((bedroomcnt IS NULL OR isnan(bedroomcnt))) AS count, count_if((bedroomcnt IS NULL OR isnan(bedroomcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 7 AS pos, 'buildingclasstypeid' AS "column", count_if((buildingclasstypeid IS NULL)) AS count, count_if((buildingclasstypeid IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 8 AS pos, 'buildingqualitytypeid' AS "column", count_if((buildingqualitytypeid IS NULL OR isnan(buildingqualitytypeid))) AS count, count_if((buildingqualitytypeid IS NULL OR isnan(buildingqualitytypeid))) / count(*) AS percent FROM properties
UNION ALL
SELECT 9 AS pos, 'calculatedbathnbr' AS "column", count_if((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS count, count_if((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) / count(*) AS percent FROM properties
UNION ALL
SELECT 10 AS pos, 'calculatedfinishedsquarefeet' AS "column", count_if((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS count, count_if((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) / count(*) AS percent FROM properties
UNION ALL
SELECT 11 AS pos, 'finishedsquarefeet12' AS "column", count_if((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS count, count_if((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) / count(*) AS percent FROM properties
UNION ALL
SELECT 12 AS pos, 'fips' AS "column", count_if((fips IS NULL OR isnan(fips))) AS count, count_if((fips IS NULL OR isnan(fips))) / count(*) AS percent FROM properties
UNION ALL
SELECT 13 AS pos, 'fireplacecnt' AS "column", count_if((fireplacecnt IS NULL OR isnan(fireplacecnt))) AS count, count_if((fireplacecnt IS NULL OR isnan(fireplacecnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 14 AS pos, 'fullbathcnt' AS "column", count_if((fullbathcnt IS NULL OR isnan(fullbathcnt))) AS count, count_if((fullbathcnt IS NULL OR isnan(fullbathcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 15 AS pos, 'garagecarcnt' AS "column", count_if((garagecarcnt IS NULL OR isnan(garagecarcnt))) AS count, count_if((garagecarcnt IS NULL OR isnan(garagecarcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 16 AS pos, 'heatingorsystemtypeid' AS "column", count_if((heatingorsystemtypeid IS NULL)) AS count, count_if((heatingorsystemtypeid IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 17 AS pos, 'latitude' AS "column", count_if((latitude IS NULL OR isnan(latitude))) AS count, count_if((latitude IS NULL OR isnan(latitude))) / count(*) AS percent FROM properties
UNION ALL
SELECT 18 AS pos, 'longitude' AS "column", count_if((longitude IS NULL OR isnan(longitude))) AS count, count_if((longitude IS NULL OR isnan(longitude))) / count(*) AS percent FROM properties
UNION ALL
SELECT 19 AS pos, 'lotsizesquarefeet' AS "column", count_if((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS count, count_if((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) / count(*) AS percent FROM properties
UNION ALL
SELECT 20 AS pos, 'poolcnt' AS "column", count_if((poolcnt IS NULL OR isnan(poolcnt))) AS count, count_if((poolcnt IS NULL OR isnan(poolcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 21 AS pos, 'propertycountylandusecode' AS "column", count_if((propertycountylandusecode IS NULL)) AS count, count_if((propertycountylandusecode IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 22 AS pos, 'propertylandusetypeid' AS "column", count_if((propertylandusetypeid IS NULL)) AS count, count_if((propertylandusetypeid IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 23 AS pos, 'propertyzoningdesc' AS "column", count_if((propertyzoningdesc IS NULL)) AS count, count_if((propertyzoningdesc IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 24 AS pos, 'rawcensustractandblock' AS "column", count_if((rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS count, count_if((rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) / count(*) AS percent FROM properties
UNION ALL
SELECT 25 AS pos, 'regionidcity' AS "column", count_if((regionidcity IS NULL OR isnan(regionidcity))) AS count, count_if((regionidcity IS NULL OR isnan(regionidcity))) / count(*) AS percent FROM properties
UNION ALL
SELECT 26 AS pos, 'regionidcounty' AS "column", count_if((regionidcounty IS NULL OR isnan(regionidcounty))) AS count, count_if((regionidcounty IS NULL OR isnan(regionidcounty))) / count(*) AS percent FROM properties
UNION ALL
SELECT 27 AS pos, 'regionidneighborhood' AS "column", count_if((regionidneighborhood IS NULL OR isnan(regionidneighborhood))) AS count, count_if((regionidneighborhood IS NULL OR isnan(regionidneighborhood))) / count(*) AS percent FROM properties
UNION ALL
SELECT 28 AS pos, 'regionidzip' AS "column", count_if((regionidzip IS NULL OR isnan(regionidzip))) AS count, count_if((regionidzip IS NULL OR isnan(regionidzip))) / count(*) AS percent FROM properties
UNION ALL
SELECT 29 AS pos, 'roomcnt' AS "column", count_if((roomcnt IS NULL OR isnan(roomcnt))) AS count, count_if((roomcnt IS NULL OR isnan(roomcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 30 AS pos, 'storytypeid' AS "column", count_if((storytypeid IS NULL)) AS count, count_if((storytypeid IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 31 AS pos, 'typeconstructiontypeid' AS "column", count_if((typeconstructiontypeid IS NULL)) AS count, count_if((typeconstructiontypeid IS NULL)) / count(*) AS percent FROM properties
UNION ALL
SELECT 32 AS pos, 'unitcnt' AS "column", count_if((unitcnt IS NULL OR isnan(unitcnt))) AS count, count_if((unitcnt IS NULL OR isnan(unitcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 33 AS pos, 'yearbuilt' AS "column", count_if((yearbuilt IS NULL OR isnan(yearbuilt))) AS count, count_if((yearbuilt IS NULL OR isnan(yearbuilt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 34 AS pos, 'numberofstories' AS "column", count_if((numberofstories IS NULL OR isnan(numberofstories))) AS count, count_if((numberofstories IS NULL OR isnan(numberofstories))) / count(*) AS percent FROM properties
UNION ALL
SELECT 35 AS pos, 'structuretaxvaluedollarcnt' AS "column", count_if((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS count, count_if((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 36 AS pos, 'taxvaluedollarcnt' AS "column", count_if((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS count, count_if((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 37 AS pos, 'assessmentyear' AS "column", count_if((assessmentyear IS NULL OR isnan(assessmentyear))) AS count, count_if((assessmentyear IS NULL OR isnan(assessmentyear))) / count(*) AS percent FROM properties
UNION ALL
SELECT 38 AS pos, 'landtaxvaluedollarcnt' AS "column", count_if((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS count, count_if((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) / count(*) AS percent FROM properties
UNION ALL
SELECT 39 AS pos, 'taxamount' AS "column", count_if((taxamount IS NULL OR isnan(taxamount))) AS count, count_if((taxamount IS NULL OR isnan(taxamount))) / count(*) AS percent FROM properties
UNION ALL
SELECT 40 AS pos, 'censustractandblock' AS "column", count_if((censustractandblock IS NULL OR isnan(censustractandblock))) AS count, count_if((censustractandblock IS NULL OR isnan(censustractandblock))) / count(*) AS percent FROM properties
)
SELECT "column", count, percent, CAST(row_number() OVER (ORDER BY count DESC, pos) AS INTEGER) AS rank FROM per_column
