SELECT * FROM _clean_schedule
