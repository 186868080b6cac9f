WITH started AS (
    SELECT peer, block FROM checks JOIN (${title_blocks}) USING (task)
), flags AS (
    SELECT nickname IN (SELECT peer FROM started WHERE block = 'C') AS one,
           nickname IN (SELECT peer FROM started WHERE block = 'SQL') AS two
    FROM peers
)
SELECT round(100 * count_if(one) / count(*))::BIGINT AS started_block_1,
       round(100 * count_if(two) / count(*))::BIGINT AS started_block_2,
       round(100 * count_if(one AND two) / count(*))::BIGINT AS started_both_blocks,
       100 - round(100 * count_if(one OR two) / count(*))::BIGINT AS didnt_start_any_blocs
FROM flags
