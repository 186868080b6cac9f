WITH reviews AS (
    SELECT check_id AS id, count(*) FILTER (state = 'Start') AS starts,
           count(*) FILTER (state <> 'Start') AS verdicts, list(DISTINCT checking_peer) AS involved
    FROM p2p GROUP BY check_id
), awards AS (
    SELECT check_id AS id, count(*) AS awarded, max(xp_amount) AS best FROM xp GROUP BY check_id
), findings AS (
    SELECT id AS check_id,
           NOT reviewed AS no_events,
           verdicts = 0 AS left_open,
           starts = 0 AS no_start,
           starts > 1 AS several_starts,
           verdicts > 1 AS several_verdicts,
           review_success AND review_failure AS conflicting_verdicts,
           len(involved) > 1 AS several_reviewers,
           list_contains(involved, peer) AS self_review,
           tested AND NOT review_success AS autocheck_without_pass,
           awarded > 1 AS several_awards,
           best > max_xp AS award_above_max,
           has_award AND (review_failure OR test_failure) AS award_on_failure,
           NOT has_award AND review_success AND NOT review_failure AND NOT test_failure AS award_missing
    FROM (${flagged_checks})
    LEFT JOIN reviews USING (id)
    LEFT JOIN awards USING (id)
    LEFT JOIN tasks ON title = task
)
SELECT check_id, finding
FROM (UNPIVOT findings ON COLUMNS(* EXCLUDE check_id) INTO NAME finding VALUE applies)
WHERE applies
