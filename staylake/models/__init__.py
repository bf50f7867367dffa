"""Models trained on bookings. Data that scales with the number of hotels or guests stays in DataFrames."""
