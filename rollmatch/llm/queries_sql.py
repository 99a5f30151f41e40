"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# The leading columns of `host_rules`, which depend only on each document's own text.
TEXT_SIGNALS_SQL = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_SPACE}) AS words,
               len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, {_NON_SPACE})) AS lines
        FROM documents),
    triples AS (
        SELECT doc_id, unnest(range(len(words) - 2)) AS place,
               unnest(list_zip(words, words[2:], words[3:], true)) AS triple
        FROM split),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS repeated
        FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)"""

DECONTAMINATION_SQL = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC}) AS words FROM documents),
    items AS (SELECT item_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC}) AS words FROM benchmark),
    windows AS (
        SELECT item_id, least(len(words), 13) AS size, unnest(list_transform(
            range(greatest(len(words) - 12, 1)),
            lambda place: array_to_string(words[place + 1:place + 13], ' '))) AS run
        FROM items WHERE len(words) > 0),
    runs AS (
        SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS first_word, unnest(list_transform(
            range(len(words) - size + 1),
            lambda place: array_to_string(words[place + 1:place + size], ' '))) AS run
        FROM texts, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
        FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word
              FROM runs JOIN windows USING (size, run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(list_count(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""

JACCARD_JOIN_SQL = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, text, list_distinct(list_transform(
            range(least(len(words), greatest(len(words) - 3, 1))),
            lambda place: array_to_string(words[place + 1:place + 4], ' '))) AS shingles
        FROM (SELECT doc_id, text, regexp_extract_all({_LOWER}, {_NON_SPACE}) AS words FROM documents)),
    entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT one.doc_id, other.doc_id AS other_id FROM entries AS one JOIN entries AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sets
        UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, len(shingles) AS n_shingles, component_id,
           if(len(shingles) > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS representative_id
    FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""
