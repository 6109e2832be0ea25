SELECT * EXCLUDE (min_key) FROM star_sizes
