"""DuckDB equivalents of the ``queries`` results that can be expressed in SQL."""

from tallyshelf.llm.queries import SITE_RULES

# Each page's host and path, with the longest matching site rule and its verdict (both null if no rule matches).
SITE_RULE_MATCHES = f"""
WITH rules(kind, rule, verdict) AS (VALUES {", ".join(map(str, SITE_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, regexp_extract(rule, '/.*'))
GROUP BY ALL"""
