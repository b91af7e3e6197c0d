"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring it) keeps the plan stable,
lets a scan of many files skip the footer-merging pass, and makes a drifted
file fail loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Property records: one row per listing, wide and sparse.
PROPERTIES = _schema(
    ("id", _L),
    ("parcelid", _L),
    ("airconditioningtypeid", _I),
    ("architecturalstyletypeid", _I),
    ("basementsqft", _D),
    ("bathroomcnt", _D),
    ("bedroomcnt", _D),
    ("buildingclasstypeid", _I),
    ("buildingqualitytypeid", _D),
    ("calculatedbathnbr", _D),
    ("calculatedfinishedsquarefeet", _D),
    ("finishedsquarefeet12", _D),
    ("fips", _D),
    ("fireplacecnt", _D),
    ("fullbathcnt", _D),
    ("garagecarcnt", _D),
    ("heatingorsystemtypeid", _I),
    ("latitude", _D),
    ("longitude", _D),
    ("lotsizesquarefeet", _D),
    ("poolcnt", _D),
    ("propertycountylandusecode", _S),
    ("propertylandusetypeid", _I),
    ("propertyzoningdesc", _S),
    ("rawcensustractandblock", _D),
    ("regionidcity", _D),
    ("regionidcounty", _D),
    ("regionidneighborhood", _D),
    ("regionidzip", _D),
    ("roomcnt", _D),
    ("storytypeid", _I),
    ("typeconstructiontypeid", _I),
    ("unitcnt", _D),
    ("yearbuilt", _D),
    ("numberofstories", _D),
    ("structuretaxvaluedollarcnt", _D),
    ("taxvaluedollarcnt", _D),
    ("assessmentyear", _D),
    ("landtaxvaluedollarcnt", _D),
    ("taxamount", _D),
    ("censustractandblock", _D),
)

# Recorded transactions of a parcel with the model's log error.
PREDICTIONS = _schema(
    ("id", _L),
    ("parcelid", _L),
    ("logerror", _D),
    ("transactiondate", T.DateType()),
)

# Code lookups: (lookup table, code column, description column), in the
# order the descriptions are appended to a property record.
LOOKUPS: tuple[tuple[str, str, str], ...] = (
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
)

LOOKUP_SCHEMAS = {table: _schema((key, _I), (desc, _S)) for table, key, desc in LOOKUPS}

# Mall customers.
SHOPPERS = _schema(
    ("customer_id", _L),
    ("gender", _S),
    ("age", _I),
    ("annual_income", _D),
    ("spending_score", _I),
)

# Measured flowers.
FLOWERS = _schema(
    ("flower_id", _L),
    ("sepallength", _D),
    ("sepalwidth", _D),
    ("petallength", _D),
    ("petalwidth", _D),
    ("species", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "properties": PROPERTIES,
    "predictions": PREDICTIONS,
    "shoppers": SHOPPERS,
    "flowers": FLOWERS,
    **LOOKUP_SCHEMAS,
}

HOUSING_TABLES = ("properties", "predictions") + tuple(t for t, _, _ in LOOKUPS)
