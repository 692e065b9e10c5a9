"""Brute-force reference queries in DuckDB SQL that define the expected output of selected jobs."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
stored AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload)
                   ELSE page_id END AS stored_by
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN stored_by = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(stored_by, page_id) AS refers_to
FROM stored
"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda first: array_to_string(words[first:first + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

CHAT_AUDIT_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS turns,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256,
       length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
       length(turns) + n_turns * (length('<turn><content></turn>') - 1) + len(regexp_extract_all(
           turns, '<\\*(/?turn|content|image|audio|document|\|endoftext\|)>')) AS formatted_chars
FROM joined
"""

WORD_OCCURRENCES_SQL = """
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[A-Za-zÀ-ÿ]+')) AS word
FROM documents
"""

# Expects an ``occurrences`` table with a ``word`` column.
SPELLING_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
),
cuts AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
),
near(one, other) AS (
    SELECT a.word, b.word FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM cuts
    UNION SELECT rest, word FROM cuts
),
rivals AS (
    SELECT one AS word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
           max(n) AS best_n
    FROM near JOIN words ON words.word = other GROUP BY one
),
formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 2 * n, best, NULL) AS form,
           if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN rivals USING (word)
),
followed(word, root, onward) AS (
    SELECT word, word, form FROM formed
    UNION ALL
    SELECT followed.word, onward, form FROM followed JOIN formed ON formed.word = onward
)
SELECT word, form, root, n, n_near, form_n
FROM formed JOIN followed USING (word) WHERE onward IS NULL
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) FROM ({SPELLING_GROUPS_SQL})"
)
