SELECT * FROM clean_flights
