SELECT plate, vehicle_type, make FROM stored_vehicles ANTI JOIN drivers USING (plate)
