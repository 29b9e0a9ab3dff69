SELECT * FROM tile_filters
