-- Every profile row, unchanged.
SELECT id, create_date, birth_date, gender, id_country, id_location, login_region FROM demography
