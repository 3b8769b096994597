"""DuckDB SQL equivalents of the queries in :mod:`halfpast.llm.queries` expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS w FROM documents
),
windows AS (
    SELECT item_id, least(len(w), 10) AS size, array_to_string(w[place : place + 9], ' ') AS words
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 8, 2))) AS place
          FROM (SELECT item_id, {_WORDS} AS w FROM benchmark) WHERE len(w) > 0)
),
runs AS (
    SELECT row_no, size, unnest(range(1, len(w) + 1)) AS place,
           unnest([array_to_string(w[i : i + size - 1], ' ') FOR i IN range(1, len(w) + 1)]) words
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)
),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
          FROM runs JOIN windows USING (size, words))
    GROUP BY row_no
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

DUPLICATE_GROUPS = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           if(len(w) < 2, w, list_distinct([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) s
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents)
),
members AS (SELECT row_no, len(s) AS size, unnest(s) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.row_no AS here, b.row_no AS there FROM members a JOIN members b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT row_no, doc_id AS origin FROM sets
    UNION SELECT there, origin FROM reached JOIN links ON row_no = here
)
SELECT doc_id, len(s) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_no, min(origin) AS component_id FROM reached GROUP BY 1) USING (row_no)
"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') source,
           regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS MATERIALIZED (SELECT row_no, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 30),
counts AS (
    SELECT lang, source, term, count(row_no)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
    LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM counts
),
overall AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM shares GROUP BY ALL)
),
items AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p))::BIGINT AS value
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, 0
    FROM (SELECT DISTINCT lang, source FROM docs) a
    JOIN (SELECT DISTINCT lang, source FROM docs) b USING (lang) ANTI JOIN kept USING (lang)
    WHERE a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
