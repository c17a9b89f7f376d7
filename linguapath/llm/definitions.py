"""DuckDB reference SQL that defines the expected results of selected corpus queries in tests."""

_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    )"""

BOILERPLATE_FREE_DOCUMENTS_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number, string_split(text, chr(10)) AS lines FROM documents
),
line AS (
    SELECT *, regexp_replace(sent, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT number, source, unnest(lines) AS sent, generate_subscripts(lines, 1) AS place
        FROM numbered
        WHERE text <> ''
    )
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS removed
    FROM line
)
SELECT
    doc_id,
    coalesce(string_agg(sent, chr(10) ORDER BY place) FILTER (NOT removed), left(text, 0)) AS text,
    count(sent) AS n_lines,
    count(sent) FILTER (removed) AS n_removed
FROM numbered LEFT JOIN judged USING (number)
GROUP BY number, doc_id, numbered.text
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
ranked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS largest FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest, 'revisit', 'response')
        AS record_type,
    if(record_type = 'revisit', largest, NULL) AS refers_to
FROM ranked
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
),
shingle AS (
    SELECT DISTINCT
        doc_id, unnest([words[n : n + 2] FOR n IN range(1, greatest(len(words) - 1, 2))]) AS run
    FROM worded
    WHERE len(words) > 0
),
sized AS (
    SELECT doc_id, count(run) AS n_shingles FROM worded LEFT JOIN shingle USING (doc_id) GROUP BY 1
),
link AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingle a JOIN shingle b USING (run)
        GROUP BY ALL
    )
    JOIN sized a ON a.doc_id = one
    JOIN sized b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sized
    UNION
    SELECT doc_id, other FROM reach JOIN link ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sized JOIN reach USING (doc_id)
GROUP BY ALL
"""

UNIGRAM_SCORES_SQL = f"""
WITH token AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' end')) AS word FROM folded_documents
),
counted AS (
    SELECT word, count(*) AS seen FROM token WHERE NOT held_out GROUP BY word
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT count(*) FROM token WHERE NOT held_out) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counted)))
        AS base_score
FROM token LEFT JOIN counted USING (word)
GROUP BY doc_id, held_out
"""
