-- Old profiles as preimages and new ones as postimages.
SELECT
    profile_id, email, credits::BIGINT AS credits, balance, active, locker, NULL::VARCHAR AS campus,
    'update_preimage' AS _change_type,
    1::BIGINT AS _commit_version,
    to_timestamp(1) AS _commit_timestamp
FROM profiles_old
UNION ALL
SELECT profile_id, email, credits, balance, active, NULL, campus, 'update_postimage', 2, to_timestamp(999)
FROM profiles_new
