"""Reference DuckDB SQL for the deduplication queries. Tests compare the two implementations on small tables."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')".format
_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components: the minimum id reachable from each node. Needs `nodes` (id) and symmetric `links` (a, b).
_COMPONENTS = """
reached(id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON a = other),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
        AND list_bool_or(list_transform(embedding, lambda x: x != 0))),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON len(x.vector) = len(y.vector) AND x.id != y.id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id AS id, {_WORDS(_LOWER_CASED)} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT id, list_distinct(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda first: nullif(array_to_string(words[first:first + 4], ' '), '')
    )) AS shingles FROM split),
nodes AS (SELECT id, len(shingles) AS size FROM sets),
held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM held x JOIN held y USING (shingle) GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id FROM components JOIN nodes USING (id)"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS("text")} AS words FROM documents)),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat FROM windows),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
