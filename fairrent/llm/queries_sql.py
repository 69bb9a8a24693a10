"""DuckDB reference SQL for the columns in ``queries`` that do not depend on a fitted model.

The queries implement the definitions directly with all-pairs joins, so use them only on test data.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"[^\x20\x09-\x0D]+"
_WORDS = f"regexp_extract_all(coalesce(text, ''), '{_WORD}')"
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_LOWER_WORDS = f"regexp_extract_all({_LOWERED}, '{_WORD}')"

# DuckDB has no CRC-32, so the holdout split is read from the table folds (doc_id, held_out).
WORD_LIKELIHOODS = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

SURFACE_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words, coalesce(text, '') AS body,
           [one FOR one IN string_split(body, chr(10)) IF regexp_matches(one, '{_WORD}')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY third IS NOT NULL
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1),
         range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

_REACHABILITY_CTE = """reached (id, other) AS (
    SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a)"""

TEXT_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, list_distinct(
        if(len(words) < 2, words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    ) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)
), postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT x.id AS a, y.id AS b FROM postings x JOIN postings y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), {_REACHABILITY_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles,
       min(other) AS component_id, min(other) = id AS kept
FROM nodes JOIN reached USING (id) GROUP BY id, n_shingles
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
                     AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id <> y.id
    WHERE if(len(x.vector) = len(y.vector), list_cosine_similarity(x.vector, y.vector), 0) >= 0.9
), {_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       min(other) AS component_id, min(other) = id AS kept
FROM reached GROUP BY id
"""
