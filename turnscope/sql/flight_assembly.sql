SELECT * FROM flight_assembly
