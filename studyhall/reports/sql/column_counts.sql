[count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
