"""DuckDB SQL reference implementations of corpus jobs, used to cross-check the Spark code."""

_CRC32_OF_CONTENT = """xor(4294967295, list_reduce(
    [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(content), '..')],
    lambda crc, byte: list_reduce(
        range(8), lambda rest, _: xor(rest >> 1, (rest & 1) * 3988292384), xor(crc, byte)),
    4294967295))"""

SHARD_MANIFEST = f"""
    WITH sized AS (
        SELECT doc_id, encode(coalesce(text, '')) AS content, octet_length(content) + 1 AS size
        FROM documents),
    placed AS (
        SELECT *,
            (2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()) AS cut
        FROM sized)
    SELECT doc_id, size, {_CRC32_OF_CONTENT} AS text_crc32, 'bytes' AS law, cut::INT AS shard,
        row_number() OVER (PARTITION BY cut ORDER BY doc_id) - 1 AS slot, NULL::INT AS grown_shard
    FROM placed"""

SIMILARITY_CLASSES = r"""
    WITH RECURSIVE spelled AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            concat_ws(' ', words[i], words[i + 1], words[i + 2])
            FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM spelled WHERE len(words) > 0),
    sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS partner FROM sets a JOIN sets b USING (shingle)
        WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id,
        (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
        (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
        min(origin) AS component_id
    FROM reached GROUP BY doc_id"""

ARCHIVE_INDEX = r"""
    SELECT page_id,
        coalesce(regexp_replace(nullif(url, ''), '[\x00-\x20\x7F]', '%20', 'g'), 'about:blank')
            AS url,
        strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        IF(payload_bytes >= 100, nullif(first_id, page_id), NULL) AS refers_to,
        IF(refers_to IS NULL, 'response', 'revisit') AS record_type
    FROM (
        SELECT *, coalesce(html, '') AS payload,
            min(page_id) OVER (PARTITION BY payload) AS first_id
        FROM pages)"""
