SELECT * FROM booking_rollup
