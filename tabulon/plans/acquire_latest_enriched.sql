-- One row per parcel: newest located property record, last (parcel, logerror)
-- group dated on or before 2017-12-31, and the seven lookup descriptions.
WITH grouped AS (
    SELECT parcelid, logerror, max(transactiondate) AS transactiondate
    FROM predictions
    GROUP BY parcelid, logerror
),
kept AS (
    SELECT * FROM grouped WHERE transactiondate <= DATE '2017-12-31'
),
located AS (
    SELECT * FROM properties
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
),
ranked AS (
    SELECT p.*, k.logerror, k.transactiondate,
           row_number() OVER (
               PARTITION BY p.parcelid
               ORDER BY k.transactiondate DESC, k.logerror ASC NULLS LAST, p.id DESC
           ) AS rn
    FROM located p
    JOIN kept k ON k.parcelid = p.parcelid
)
SELECT r.* EXCLUDE (rn),
       ac.airconditioningdesc, ars.architecturalstyledesc, bc.buildingclassdesc,
       hs.heatingorsystemdesc, lu.propertylandusedesc, st.storydesc, tc.typeconstructiondesc
FROM ranked r
LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = r.airconditioningtypeid
LEFT JOIN architecturalstyletype ars ON ars.architecturalstyletypeid = r.architecturalstyletypeid
LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = r.buildingclasstypeid
LEFT JOIN heatingorsystemtype hs ON hs.heatingorsystemtypeid = r.heatingorsystemtypeid
LEFT JOIN propertylandusetype lu ON lu.propertylandusetypeid = r.propertylandusetypeid
LEFT JOIN storytype st ON st.storytypeid = r.storytypeid
LEFT JOIN typeconstructiontype tc ON tc.typeconstructiontypeid = r.typeconstructiontypeid
WHERE r.rn = 1
