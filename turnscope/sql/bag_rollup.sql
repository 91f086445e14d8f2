SELECT * FROM bag_rollup
