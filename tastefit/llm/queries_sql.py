"""DuckDB equivalents of the queries in :mod:`tastefit.llm.queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _extract_tokens_sql(pattern: str) -> str:
    lowered = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"regexp_extract_all({lowered}, '{pattern}')"


_WORDS = _extract_tokens_sql(r"[^\x20\x09-\x0D]+")
_LETTER_RUNS = _extract_tokens_sql(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LETTER_AND_DIGIT_RUNS = _extract_tokens_sql(
    r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
)

PACKAGED_ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digits, 1 + k // 8 * 10, 10))::BIGINT >> (35 - k % 8 * 5)) % 32]
        FOR k IN range(32)], '') AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads"""

SOURCE_DIVERGENCE = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        text
    FROM documents),
uses AS MATERIALIZED (SELECT doc, lang, source, unnest({_LETTER_RUNS}) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*)::HUGEINT AS lang_n
    FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, lang_n, count(doc)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
        1 + 1000000000 * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares AS a JOIN shares AS b USING (lang, term) GROUP BY ALL),
entries AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE item != source
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM entries QUALIFY part = 'pair' OR rank <= 200"""

BENCHMARK_MATCHES = f"""
WITH uses AS MATERIALIZED (SELECT doc_id, unnest({_LETTER_AND_DIGIT_RUNS}) AS term FROM documents),
totals AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM uses),
counts AS MATERIALIZED (SELECT doc_id, term, count(*) AS tf FROM uses GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term, n_documents),
lengths AS (
    SELECT doc_id, 100 - 75 + 75 * count(*) * n_documents // n_terms AS m
    FROM uses, totals GROUP BY doc_id, n_documents, n_terms),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_LETTER_AND_DIGIT_RUNS}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""

SHINGLE_CLASSES = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[k + 1:k + 4], ' ')
        FOR k IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a JOIN members AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other
    FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""
