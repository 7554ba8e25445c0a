SELECT * FROM ${loaded_cities}
