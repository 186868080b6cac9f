SELECT DISTINCT unnest([peer_1, peer_2]) AS peer, unnest([peer_2, peer_1]) AS friend FROM friends
