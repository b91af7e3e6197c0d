-- Every property record with the seven lookup descriptions.
SELECT p.*,
       ac.airconditioningdesc, ars.architecturalstyledesc, bc.buildingclassdesc,
       hs.heatingorsystemdesc, lu.propertylandusedesc, st.storydesc, tc.typeconstructiondesc
FROM properties p
LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = p.airconditioningtypeid
LEFT JOIN architecturalstyletype ars ON ars.architecturalstyletypeid = p.architecturalstyletypeid
LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = p.buildingclasstypeid
LEFT JOIN heatingorsystemtype hs ON hs.heatingorsystemtypeid = p.heatingorsystemtypeid
LEFT JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
LEFT JOIN storytype st ON st.storytypeid = p.storytypeid
LEFT JOIN typeconstructiontype tc ON tc.typeconstructiontypeid = p.typeconstructiontypeid
