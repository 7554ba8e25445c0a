-- The great-circle distance between (latitude, longitude) and (lat, lng).
2 * 6371000 * asin(sqrt(least(1,
    sin(radians(lat - latitude) / 2) ^ 2
    + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lng - longitude) / 2) ^ 2
)))
