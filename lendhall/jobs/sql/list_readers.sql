SELECT * EXCLUDE (registration_date) FROM readers
