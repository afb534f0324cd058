WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT uid, id FROM tracking WHERE uid IS NOT NULL
), reached (uid, other) AS (
    SELECT uid, uid FROM sign_ins
    UNION
    SELECT r.uid, b.uid FROM reached r JOIN sign_ins a ON a.uid = r.other JOIN sign_ins b ON b.id = a.id
)
SELECT r.uid, min(other) AS group_uid, count(DISTINCT other) AS browsers, count(DISTINCT id) AS accounts
FROM reached r JOIN sign_ins s ON s.uid = r.other GROUP BY r.uid
