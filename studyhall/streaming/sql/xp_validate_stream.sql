SELECT id, check_id, xp_amount, coalesce(${plans/broken_award_rule}, 'accepted') AS outcome FROM xp AS offer
