-- The property records, as read back from their CSV copy.
SELECT * FROM properties
