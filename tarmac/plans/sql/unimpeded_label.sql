SELECT gufi, fraction_speed_gte_threshold, "unimpeded_AMA" FROM {unimpeded_ama_rows} x
