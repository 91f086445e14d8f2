SELECT * FROM distinct_booking_legs
