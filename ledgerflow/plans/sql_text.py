"""DuckDB spellings of the tokenizer rules, used by the reference SQL of the jobs.

``split_sql(x, sep)`` returns the tokens of ``x`` split at every ``sep`` with
trailing empty tokens dropped, one empty token for an empty string, none for a
string of separators only, and NULL for NULL. ``lines_sql(b)`` returns the
lines of a file body.
"""

from __future__ import annotations


def split_sql(x: str, sep: str = "' '") -> str:
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' THEN [''] "
            f"WHEN rtrim({x}, {sep}) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({x}, {sep}), {sep}) END)")


def lines_sql(b: str) -> str:
    nb = f"regexp_replace({b}, '^\\x{{FEFF}}', '')"
    stripped = f"regexp_replace({nb}, '(\\r\\n|\\n|\\r)$', '')"
    return (f"(CASE WHEN {nb} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({stripped}, '\\r\\n|\\n|\\r') END)")


SENTENCES_CTE = """
s AS (SELECT sentence_id, max(spout_id) AS spout_id, max(seq) AS seq,
             max(sentence) AS sentence, max(emitted_at) AS emitted_at, count(*) AS deliveries
      FROM sentence_feed GROUP BY sentence_id),
sw AS (SELECT sentence_id, spout_id, seq, emitted_at,
              generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS word
       FROM (SELECT *, """ + split_sql("sentence") + """ AS l FROM s))"""

FILES_CTE = """
rf AS (SELECT * FROM (
         SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at, file_id) AS nth
         FROM text_drops
         WHERE path LIKE '%.txt' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$'))
       WHERE nth = 1),
fl AS (SELECT file_id, path, modified_at, generate_subscripts(l, 1) - 1 AS line_no,
              unnest(l) AS line
       FROM (SELECT *, """ + lines_sql("body") + """ AS l FROM rf)),
fw AS (SELECT file_id, modified_at, line_no, generate_subscripts(l, 1) - 1 AS pos,
              unnest(l) AS word
       FROM (SELECT *, """ + split_sql("line", "chr(9)") + """ AS l FROM fl))"""
