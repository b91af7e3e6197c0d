-- Land-use code frequencies, ranked by count then smaller code.
SELECT propertylandusetypeid AS value, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, propertylandusetypeid) AS INTEGER) AS rank
FROM properties WHERE propertylandusetypeid IS NOT NULL GROUP BY propertylandusetypeid
