SELECT * FROM cities WHERE abs(lat) <= 90 AND abs(lng) <= 180
