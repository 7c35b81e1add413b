"""Brute-force DuckDB SQL reference implementations of some of the corpus queries."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WORDS_LOST_TO_EARLIER_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
    SELECT *, CASE WHEN place + 49 <= n THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) END AS passage
    FROM placed),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
