SELECT *,
       id IN (SELECT check_id FROM p2p) AS reviewed,
       id IN (SELECT check_id FROM p2p WHERE state = 'Success') AS review_success,
       id IN (SELECT check_id FROM p2p WHERE state = 'Failure') AS review_failure,
       id IN (SELECT check_id FROM verter) AS tested,
       id IN (SELECT check_id FROM verter WHERE state = 'Success') AS test_success,
       id IN (SELECT check_id FROM verter WHERE state = 'Failure') AS test_failure,
       id IN (SELECT check_id FROM xp) AS has_award
FROM checks
