SELECT peer
FROM (${completions})
GROUP BY peer
HAVING list_has_all(list(task), ['C2_lantern_log', 'C3_ribbon_buffer'])
   AND NOT list_contains(list(task), 'NET3_Signal Fires')
