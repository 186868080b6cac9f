SELECT id AS check_id, peer, task, date,
       CASE WHEN review_failure THEN 'failed' WHEN review_success THEN 'passed'
            WHEN reviewed THEN 'open' ELSE 'none' END AS review,
       CASE WHEN test_failure THEN 'failed' WHEN test_success THEN 'passed'
            WHEN tested THEN 'open' ELSE 'none' END AS autocheck,
       CASE WHEN review_failure OR test_failure THEN 'failed' WHEN review_success THEN 'passed'
            ELSE 'pending' END AS outcome,
       (SELECT sum(xp_amount) FROM xp WHERE xp.check_id = flagged.id)::BIGINT AS xp
FROM (${flagged_checks}) AS flagged
