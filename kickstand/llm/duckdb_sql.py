"""DuckDB SQL equivalents of the corpus queries, for the columns that can be expressed in SQL."""

BASE_QUALITY_COUNTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS window_words
    FROM (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(window_words) = 8
    QUALIFY count(*) OVER (PARTITION BY row_no, window_words) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n_covered
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS word_no FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

MATCHING_URL_RULES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
) AS rule
FROM urls
"""
