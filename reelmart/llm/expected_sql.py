"""DuckDB reference queries used to test those of this package's queries that SQL can express."""

WORDS_LEFT_BY_EARLIER_DOCUMENTS = r"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, doc_id,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS MATERIALIZED (
        SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
    ),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS is_whole
        FROM words
        WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ),
    judged AS (
        SELECT *,
               coalesce(is_whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id, false) AS seen
        FROM windows
    ),
    marked AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING) AS removed
        FROM judged
    )
    SELECT docs.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM docs LEFT JOIN marked USING (doc)
    GROUP BY doc, docs.doc_id
"""

SHINGLE_SET_COMPONENTS = r"""
    WITH RECURSIVE docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS (
        SELECT doc, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM docs
    ),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc, string_agg(word, ' ') OVER ahead AS shingle FROM words
        WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n_words - 4, 1)
    ),
    sizes AS (
        SELECT doc, count(*) AS size, md5(string_agg(shingle, chr(9) ORDER BY shingle)) AS digest
        FROM shingles GROUP BY doc
    ),
    shared AS (
        SELECT a.doc AS one, b.doc AS other, count(*) AS overlap
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc <> b.doc GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
        WHERE 100 * overlap >= 80 * (a.size + b.size - overlap)
    ),
    reach AS (
        SELECT doc, doc_id FROM docs
        UNION
        SELECT other, doc_id FROM reach JOIN links ON doc = one
    )
    SELECT docs.doc_id, coalesce(size, 0) AS n_shingles, min(reach.doc_id) AS component_id,
           min(docs.doc_id) OVER (PARTITION BY coalesce(digest, doc::VARCHAR)) AS class_id
    FROM docs JOIN reach USING (doc) LEFT JOIN sizes USING (doc)
    GROUP BY doc, docs.doc_id, size, digest
"""

# Reads `turns` and the ids in `conversations`. Turn numbers must be unique within a conversation.
PREFIX_TRIE_NODES = """
    WITH steps AS (
        SELECT conv_id, strlen(coalesce(text, '')) AS n_bytes, row_number() OVER so_far AS depth,
               list(md5(coalesce(role, '')) || md5(coalesce(text, ''))) OVER so_far AS path
        FROM turns
        WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST ROWS UNBOUNDED PRECEDING)
        UNION ALL
        SELECT DISTINCT conv_id, 0, 0, [] FROM conversations
    ),
    visits AS MATERIALIZED (
        SELECT conv_id, n_bytes, depth, md5(path::VARCHAR) AS node,
               lag(md5(path::VARCHAR)) OVER along AS parent,
               lead(md5(path::VARCHAR)) OVER along AS child
        FROM steps WINDOW along AS (PARTITION BY conv_id ORDER BY depth)
    ),
    nodes AS MATERIALIZED (
        SELECT node, parent, depth, n_bytes, min(conv_id) AS conv_id, count(*) AS n_convs,
               count(DISTINCT child) AS n_children,
               string_agg(conv_id, ',' ORDER BY conv_id) FILTER (child IS NULL) AS ends
        FROM visits GROUP BY node, parent, depth, n_bytes
    ),
    subtrees AS (
        SELECT above.node, count(*) FILTER (n_children = 0) AS n_leaves,
               sum((n_convs - 1) * below.n_bytes)::BIGINT AS saved_tokens
        FROM nodes below JOIN visits above USING (conv_id)
        WHERE above.depth <= below.depth GROUP BY above.node
    )
    SELECT n.conv_id, n.depth, p.conv_id AS parent_conv_id, n.n_convs, n.n_children, n_leaves,
           saved_tokens, sha256(coalesce(n.ends, '')) AS ends_sha256
    FROM nodes n JOIN subtrees USING (node) LEFT JOIN nodes p ON p.node = n.parent
"""
