CASE
    WHEN offer.check_id NOT IN (SELECT id FROM checks) THEN 'unknown_check'
    WHEN offer.xp_amount > (SELECT max_xp FROM tasks JOIN checks ON task = title WHERE checks.id = offer.check_id)
        THEN 'above_max'
    WHEN offer.check_id IN (SELECT check_id FROM p2p WHERE state <> 'Start' GROUP BY 1 HAVING count(*) > 1)
        THEN 'several_verdicts'
    WHEN offer.check_id IN (SELECT check_id FROM p2p WHERE state = 'Failure') THEN 'review_failed'
    WHEN offer.check_id IN (SELECT check_id FROM verter WHERE state = 'Failure') THEN 'autocheck_failed'
END
