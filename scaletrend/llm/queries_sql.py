"""Straightforward DuckDB reference SQL for the queries in :mod:`scaletrend.llm.queries` that SQL can express."""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (SELECT line_key FROM keyed WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10),
judged AS (SELECT *, line_key IN (FROM common) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""

CHAT_PERSPECTIVES = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(nullif(role, ''), 'unknown') AS speaker, coalesce(text, '') AS text
    FROM conversations),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, sha256(text)) - 1 AS nth
    FROM turns),
participants AS (SELECT DISTINCT conv_id, speaker AS perspective FROM turns WHERE speaker <> 'system'),
rendered AS (
    SELECT conv_id, perspective, nth // 512 AS part, nth, speaker = perspective AS own,
           '<|im_start|>' || CASE speaker WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system'
               ELSE 'user name=' || regexp_replace(speaker, '[\x00-\x20<>|]+', '_', 'g') END || chr(10) AS opening,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM numbered JOIN participants USING (conv_id)),
placed AS (
    SELECT *, (sum(length(opening || body) + 1) OVER (example ORDER BY nth))::BIGINT - 1 AS body_end,
           max(part) OVER example + 1 AS n_parts
    FROM rendered WINDOW example AS (PARTITION BY conv_id, perspective))
SELECT conv_id, perspective, part, count(*) AS n_turns, string_agg(opening || body || chr(10), '' ORDER BY nth) AS text,
       coalesce(list({'start': body_end - length(body), 'end': body_end} ORDER BY nth) FILTER (own), []) AS loss_spans,
       coalesce(sum(length(body)) FILTER (own), 0)::BIGINT AS n_loss_chars,
       min(body_end - length(opening || body)) AS "offset", max(n_parts) AS n_parts
FROM placed GROUP BY conv_id, perspective, part
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
