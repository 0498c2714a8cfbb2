"""DuckDB SQL equivalents of the maker name queries."""

from fleetloom.plans.sql import (
    MAKER_RULES,
    NOISE_WORDS,
    VEHICLES_WITH_MAKERS,
    rule_matches,
    tokens,
)

CANONICAL_MAKERS = f"SELECT entity_id, cleaned, maker FROM {VEHICLES_WITH_MAKERS}"

TOKEN_FREQUENCIES = f"""
    SELECT token, count(*) AS occurrences, count(DISTINCT entity_id) AS vehicles,
           list_contains({NOISE_WORDS}, token) AS is_noise,
           count(DISTINCT entity_id) FILTER (token = string_split(cleaned, ' ')[1]) AS leads
    FROM (SELECT entity_id, cleaned, unnest({tokens("maker_description")}) AS token FROM {VEHICLES_WITH_MAKERS})
    GROUP BY token
"""

RULE_MATCH_COUNTS = f"""
    WITH hits AS (
        SELECT rule_no, cleaned, rule_no = min(rule_no) OVER (PARTITION BY entity_id) AS wins,
               {rule_matches("string_split(cleaned, ' ')")} AS whole
        FROM {VEHICLES_WITH_MAKERS} JOIN {MAKER_RULES} ON {rule_matches("cleaned")}
    )
    SELECT rule_no, result AS maker, count(wins) AS matched, count(*) FILTER (wins) AS won,
           count(*) FILTER (NOT wins) AS shadowed, count(*) FILTER (wins AND NOT whole) AS fragment_only,
           count(DISTINCT cleaned) FILTER (wins) AS spellings
    FROM {MAKER_RULES} LEFT JOIN hits USING (rule_no)
    GROUP BY rule_no, result
"""

SPELLING_CLUSTERS = f"""
    WITH RECURSIVE makers AS (
        SELECT maker, count(*) AS vehicles FROM {VEHICLES_WITH_MAKERS} WHERE maker IS NOT NULL GROUP BY maker
    ), typos AS (
        SELECT a.maker AS one, b.maker AS other FROM makers a JOIN makers b
        ON length(a.maker) >= 5 AND length(b.maker) >= 5 AND levenshtein(a.maker, b.maker) = 1
    ), reach(maker, reached) AS (
        SELECT maker, maker FROM makers UNION SELECT maker, other FROM reach JOIN typos ON reached = one
    )
    SELECT own.maker, own.vehicles, first(member.maker ORDER BY member.vehicles DESC, member.maker) AS suggested_maker,
           count(*) AS spellings, sum(member.vehicles)::BIGINT AS cluster_vehicles
    FROM makers own JOIN reach USING (maker) JOIN makers member ON member.maker = reached
    GROUP BY own.maker, own.vehicles
"""
