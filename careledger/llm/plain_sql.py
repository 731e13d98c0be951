"""DuckDB reference queries that compute results by definition, without the operators' indexes or optimizations."""

from careledger.llm.tables import WORD_PATTERN

KEPT_WORDS_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS first,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM texts
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

LETTER_RUNS_SQL = """
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+'
)) AS word
FROM documents
"""

# Reads the ``occurrences`` table. Words one edit apart share a pattern, where ``*`` matches zero or one letter.
VARIANTS_OF_OCCURRENCES_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), patterns AS (
    SELECT word, n, unnest(
        [word[:i] || '*' || word[i + 1:] FOR i IN range(length(word) + 1)]
        || [word[:i] || '*' || word[i + 2:] FOR i IN range(length(word))]
    ) AS pattern
    FROM words
), near AS (
    SELECT word, count(*) AS n_near, first(other ORDER BY other_n DESC, other) AS best, max(other_n) AS best_n
    FROM (
        SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
        FROM patterns a JOIN patterns b USING (pattern) WHERE a.word <> b.word
    )
    GROUP BY word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN near USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON forms.form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({LETTER_RUNS_SQL}) FROM ({VARIANTS_OF_OCCURRENCES_SQL})"
)

LEAF_SQL = "sha256({})".format(
    " || ".join(
        f"coalesce(strlen({column}::VARCHAR) || ':' || {column}, '-')"
        for column in ("doc_id", "source", "lang", "n_chars", "text")
    )
)

# Reads leaves from the ``bottom`` table (``tree``, ``place``, ``digest``) and hashes each Merkle tree level by level.
_WITNESSES_SQL = """
WITH RECURSIVE levels AS (
    SELECT tree, 0 AS level, place, digest, count(*) OVER (PARTITION BY tree) AS width FROM bottom
    UNION ALL
    SELECT tree, level + 1, place // 8, sha256(string_agg(digest, '' ORDER BY place)), (width + 7) // 8
    FROM levels WHERE width > 1 GROUP BY tree, level, place // 8, width
), steps AS (
    SELECT tree, level, place, {
        'left': coalesce(string_agg(digest, '') OVER (run ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), ''),
        'right': coalesce(string_agg(digest, '') OVER (run ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING), '')
    } AS step
    FROM levels WHERE width > 1 WINDOW run AS (PARTITION BY tree, level, place // 8 ORDER BY place)
), paths AS (
    SELECT bottom.tree, bottom.place AS own, unnest(range(level)) AS level
    FROM bottom JOIN levels USING (tree) WHERE width = 1
), witnesses AS (
    SELECT paths.tree, own AS place, list(step ORDER BY paths.level) AS witness
    FROM paths JOIN steps
      ON steps.tree = paths.tree AND steps.level = paths.level AND steps.place = own >> (3 * paths.level)
    GROUP BY ALL
)
SELECT bottom.*, top, coalesce(witness, []) AS witness
FROM bottom JOIN (SELECT tree, digest AS top FROM levels WHERE width = 1) USING (tree)
LEFT JOIN witnesses USING (tree, place)
"""

MERKLE_WITNESSES_SQL = f"""
WITH lower AS (
    WITH bottom AS (
        SELECT dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS tree, doc_id, {LEAF_SQL} AS digest,
               row_number() OVER (PARTITION BY lang ORDER BY doc_id NULLS FIRST, digest) - 1 AS place
        FROM documents
    ) FROM ({_WITNESSES_SQL})
), upper AS (
    WITH bottom AS (SELECT DISTINCT 0 AS tree, lower.tree AS place, top AS digest FROM lower) FROM ({_WITNESSES_SQL})
)
SELECT doc_id, lower.digest AS leaf, lower.top AS subroot, upper.top AS root, lower.witness || upper.witness AS steps,
       sha256(coalesce(array_to_string([step.left || step.right FOR step IN steps], ''), '')) AS proof_sha256
FROM lower JOIN upper ON upper.place = lower.tree
"""

MERKLE_PROOFS_SQL = f"SELECT * EXCLUDE (steps) FROM ({MERKLE_WITNESSES_SQL})"
