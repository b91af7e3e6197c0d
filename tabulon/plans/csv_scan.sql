-- The shoppers, as read back from their CSV copy.
SELECT * FROM shoppers
