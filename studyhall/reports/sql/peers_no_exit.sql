SELECT peer AS peer_nickname FROM time_tracking WHERE date = DATE '2023-10-10' AND state = 1
EXCEPT
SELECT peer FROM time_tracking WHERE date = DATE '2023-10-10' AND state = 2
