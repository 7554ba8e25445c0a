SELECT * FROM ${city_answers}
