SELECT id_1, id_2, latitude_gap, longitude_gap FROM near_rows
