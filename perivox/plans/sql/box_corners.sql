SELECT box_id, [x_min, y_min, z_min] AS corner_min, [x_max, y_max, z_max] AS corner_max FROM boxes
