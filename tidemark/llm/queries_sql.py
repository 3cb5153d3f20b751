"""DuckDB SQL reference implementations of three corpus queries."""

from tidemark.functions.sql import literals
from tidemark.llm.queries import URL_RULES
from tidemark.llm.url_filter import BLOCKED_HOST_WORDS

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages),
    digits AS (
        SELECT *,
               [(('0x' || substr(hex, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5)) & 31 FOR i IN range(32)] AS d
        FROM payloads)
    SELECT page_id, payload_bytes,
           array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', x + 1, 1) FOR x IN d], '') AS payload_digest,
           if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
    FROM digits"""

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (VALUES {", ".join(f"({literals(rule.values())})" for rule in URL_RULES)}),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages),
    matched AS (
        SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict,
               list_max(list_intersect(regexp_extract_all(p.host, '[a-z]+'), [{literals(BLOCKED_HOST_WORDS)}])) AS word
        FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1)
    SELECT page_id, host, path, rule, coalesce(verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
           if(rule IS NULL, word, NULL) AS blocked_word
    FROM matched"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
