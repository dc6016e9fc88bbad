"""Reference implementations of the exact queries in plain DuckDB SQL, not designed to scale."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_LINE_KEY = _LOWER.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

BENCHMARK_DECONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (
    SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, {_NORMALISED_WORDS} AS words FROM benchmark
),
item_windows AS (
    SELECT item, item_id, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 8, 2))) AS item_word,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS wording
    FROM items WHERE len(words) > 0
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS wording
    FROM texts JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
),
occurrences AS (
    SELECT *, first_word - item_word AS shift,
        first_word - row_number() OVER (PARTITION BY doc_id, item, first_word - item_word ORDER BY first_word) AS run
    FROM windows JOIN item_windows USING (wording)
),
quotations AS (
    SELECT doc_id, count(*) + width - 1 AS length, min(first_word) - 1 AS doc_start, item_id,
        min(item_word) - 1 AS item_start
    FROM occurrences GROUP BY doc_id, item, item_id, width, shift, run
),
longest AS (SELECT DISTINCT ON (doc_id) * FROM quotations ORDER BY length DESC, doc_start, item_id, item_start),
hit_words AS (SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word FROM occurrences),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated,
    length AS match_length, doc_start AS match_doc_start, item_id AS match_item_id, item_start AS match_item_start
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
"""

WARC_ARCHIVE = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
linked AS (
    SELECT *, nullif(max(page_id) FILTER (strlen(payload) >= 1000) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to, NULL::VARCHAR AS error
FROM linked
"""

SUBSTRING_DEDUP = rf"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS first_word,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS wording
    FROM texts
),
repeats AS (SELECT doc_id, first_word FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY wording)),
removed AS (SELECT doc_id, unnest(range(first_word, first_word + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS wording
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(wording, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

LINE_DEDUP = f"""
WITH texts AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents),
split AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM texts),
keyed AS (SELECT *, {_LINE_KEY} AS wording FROM split),
frequent AS (
    SELECT wording, max(doc_id) AS keeper FROM keyed
    WHERE length(wording) >= 20 GROUP BY wording HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
        AS kept_sha256
FROM keyed LEFT JOIN frequent USING (wording)
GROUP BY doc_id
"""

LETTER_RUNS = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWER.format(_TEXT)}, '[A-Za-z\u00c0-\u00ff]+')) AS word FROM documents
"""

# Reads the `occurrences` table. Two words are one edit apart if they differ by a single substitution or deletion.
WORD_FORMS = """
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
),
shortened AS MATERIALIZED (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON words.word = other GROUP BY near.word
),
judged AS MATERIALIZED (
    SELECT word, if(other_n >= 5 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(other_n >= 5 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
chains AS (
    SELECT word, word AS root, form AS next FROM judged
    UNION ALL SELECT chains.word, judged.word, judged.form FROM chains JOIN judged ON judged.word = chains.next
)
SELECT word, form, root, n, n_near, form_n FROM judged JOIN chains USING (word) WHERE next IS NULL
"""

SPELLING_VARIANTS = f"WITH occurrences AS ({LETTER_RUNS}) FROM ({WORD_FORMS})"

FILTER_INTERACTION_AUDIT = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, {_TEXT} AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
),
orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter)
    ON NOT contains(filter_order, letter)
),
steps AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5),
fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, filter_order[:step - 1], '') <> failed AS is_gone
    FROM judged, steps
),
counts AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
"""
