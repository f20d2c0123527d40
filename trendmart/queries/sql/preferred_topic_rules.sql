-- uses: wishes
WITH premises AS (
    SELECT profile_id, [token] AS tokens FROM wishes
    UNION ALL
    SELECT profile_id, [a.token, b.token] FROM wishes a JOIN wishes b USING (profile_id) WHERE a.token < b.token
), counted AS (
    SELECT tokens, token, count(*) AS support_count, max(premise_count) AS premise_count,
           max(token_count) AS token_count, (SELECT count(DISTINCT profile_id) FROM wishes) AS baskets
    FROM (SELECT *, count(*) OVER (PARTITION BY tokens) AS premise_count FROM premises)
    JOIN (SELECT *, count(*) OVER (PARTITION BY token) AS token_count FROM wishes) USING (profile_id)
    WHERE NOT list_contains(tokens, token)
    GROUP BY tokens, token
)
SELECT array_to_string(tokens, ';') AS antecedent, token AS consequent, support_count,
       support_count / premise_count AS confidence, confidence / (token_count / baskets) AS lift
FROM counted
WHERE support_count >= 3 AND 500 * support_count >= baskets AND 5 * support_count >= premise_count
