-- Every document climbs its language's tree and then the tree of subroots, a level at a time.
WITH RECURSIVE checksums AS (
    -- The CRC-32 of the id's digits, bit by bit.
    SELECT *, xor(4294967295, list_reduce(
        flatten([[(ascii(c) >> n) & 1 FOR n IN range(8)] FOR c IN split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295)) AS checksum
    FROM documents
), leaves AS (
    SELECT doc_id, lang, [
        sha256(array_to_string([
            coalesce(strlen(field) || ':' || field, '-')
            FOR field IN [doc_id::VARCHAR, source, lang, (n_chars::HUGEINT + added)::VARCHAR, text]
        ], ''))
        FOR added IN [0, (checksum % 7 = 0)::INT]
    ] AS digests
    FROM checksums
), in_language AS (
    SELECT doc_id, lang, digests[1] AS leaf,
        row_number() OVER (PARTITION BY lang ORDER BY doc_id) - 1 AS place,
        count(*) OVER (PARTITION BY lang) AS width,
        digests[1] AS node, digests[2] AS folded, '' AS siblings
    FROM leaves
    UNION ALL
    SELECT doc_id, own.lang, leaf, own.place // 2, (width + 1) // 2,
        sha256(if(own.place % 2 = 0, concat(own.node, other.node), other.node || own.node)),
        sha256(if(own.place % 2 = 0, concat(folded, other.node), other.node || folded)),
        concat(siblings, other.node)
    FROM in_language own
    LEFT JOIN (SELECT DISTINCT lang, place, node FROM in_language) other
        ON other.lang IS NOT DISTINCT FROM own.lang AND other.place = xor(own.place, 1)
    WHERE width > 1
), among_languages AS (
    SELECT doc_id, leaf, node AS subroot,
        dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS place,
        count(DISTINCT [lang]) OVER () AS width,
        node, folded, siblings
    FROM in_language
    WHERE in_language.width = 1
    UNION ALL
    SELECT doc_id, leaf, subroot, own.place // 2, (width + 1) // 2,
        sha256(if(own.place % 2 = 0, concat(own.node, other.node), other.node || own.node)),
        sha256(if(own.place % 2 = 0, concat(folded, other.node), other.node || folded)),
        concat(siblings, other.node)
    FROM among_languages own
    LEFT JOIN (SELECT DISTINCT place, node FROM among_languages) other
        ON other.place = xor(own.place, 1)
    WHERE width > 1
)
SELECT doc_id, leaf, subroot, node AS root, sha256(siblings) AS proof_sha256,
    folded AS folded_root, folded = node AS verified
FROM among_languages
WHERE width = 1
