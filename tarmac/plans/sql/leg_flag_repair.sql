SELECT gufi, isarrival, isdeparture, arrival_cleared, departure_cleared FROM {repaired_rows} x
