-- uses: claim_policy_match
SELECT source_entity AS entity, count(*) AS rows_total, count(*) FILTER (outcome <> 'covered') AS rows_failed,
    count(*) FILTER (outcome = 'unverifiable') AS rows_unverifiable
FROM claim_policy_match GROUP BY ALL
