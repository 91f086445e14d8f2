SELECT * FROM bag_transfer_flags
