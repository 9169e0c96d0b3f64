SELECT DISTINCT region, neighbourhood, room_type, property_type FROM valid_listings
