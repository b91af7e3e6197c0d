-- Total rooms as bedrooms plus bathrooms.
SELECT id, bedroomcnt, bathroomcnt, bedroomcnt + bathroomcnt AS total_rooms FROM properties
