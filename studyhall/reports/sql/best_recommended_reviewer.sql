SELECT * FROM (${friend_recommendations}) QUALIFY votes = max(votes) OVER (PARTITION BY peer)
