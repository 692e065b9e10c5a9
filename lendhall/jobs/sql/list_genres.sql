SELECT * FROM genres
