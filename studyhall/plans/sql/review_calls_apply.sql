SELECT seq, outcome, event_id, check_id FROM (${settled_reviews})
