"""DuckDB SQL stating what the jobs return, used to test them.

Each constant is one SELECT over the tables registered as views under their
names (``dump_pages``, ``dup_reports``, ``run_metrics``). The constants are
composed from shared fragments: the article rules, the regex tokenizer and
32-bit Murmur3 (x86, seed 42) written out with DuckDB list lambdas, so
hashed sets, MinHash signatures and the LSH join can be replayed exactly.
All-pairs comparisons here are cross joins: fine for test scales, and the
reason the jobs themselves use prefix filtering and LSH instead.
"""

from __future__ import annotations

_MASK = "4294967295::UBIGINT"


def _mul(x: str, c: int) -> str:
    return f"((({x}) * {c}::UBIGINT) & {_MASK})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & {_MASK})"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, 0xCC9E2D51), 15), 0x1B873593)


def _mix_h(h: str, k: str) -> str:
    return f"((({_rotl(f'xor({h}, {_mix_k(k)})', 13)}) * 5 + 3864292196::UBIGINT) & {_MASK})"


_BLOCK = " | ".join(
    f"(ascii(tok[4 * b + {j + 1}])::UBIGINT << {8 * j})" for j in range(4)
)

# Murmur3 x86 32-bit of an ASCII token ``tok`` with seed 42, as an unsigned value.
MURMUR3_CTES = f"""
mm_body AS (
  SELECT rid, tok, length(tok) AS n,
    list_reduce(
      list_prepend(42::UBIGINT, list_transform(range(0, length(tok) // 4), lambda b: {_BLOCK})),
      lambda h, k: {_mix_h('h', 'k')}
    ) AS h,
    coalesce(list_sum(list_transform(range(0, length(tok) % 4),
      lambda i: ascii(tok[(length(tok) // 4) * 4 + i + 1])::UBIGINT << (8 * i))), 0)::UBIGINT AS tail
  FROM row_tokens
),
mm_tail AS (SELECT rid, tok, xor(xor(h, {_mix_k('tail')}), n::UBIGINT) AS h FROM mm_body),
mm_f1 AS (SELECT rid, tok, {_mul('xor(h, h >> 16)', 0x85EBCA6B)} AS h FROM mm_tail),
mm_f2 AS (SELECT rid, tok, {_mul('xor(h, h >> 13)', 0xC2B2AE35)} AS h FROM mm_f1),
mm_hash AS (SELECT rid, tok, xor(h, h >> 16) AS h FROM mm_f2)"""

ARTICLE_RULES = (
    "ns = 0 AND text IS NOT NULL AND length(trim(text, ' ')) >= 50 "
    "AND NOT starts_with(upper(trim(text, ' ')), '#REDIRECT')"
)

PAGES_CTE = "pages AS (SELECT id AS page_id, title, ns, revision[1].text AS text FROM dump_pages)"

# Lower-case as the default Unicode mapping does for U+0130 (i and a combining dot).
TOKENS_EXPR = (
    "list_filter(regexp_split_to_array(lower(replace(text, 'İ', 'i̇')), '\\W+'), "
    "lambda x: length(x) >= 2)"
)

# Article rows numbered by rid, with tokens.
ARTICLE_ROWS_CTES = f"""{PAGES_CTE},
articles AS (SELECT page_id, title, text FROM pages WHERE {ARTICLE_RULES}),
article_rows AS (
  SELECT row_number() OVER () AS rid, page_id, title, text, {TOKENS_EXPR} AS tokens FROM articles
)"""

# Distinct articles numbered by rid, with tokens.
DISTINCT_ROWS_CTES = f"""{PAGES_CTE},
articles AS (SELECT DISTINCT page_id, title, text FROM pages WHERE {ARTICLE_RULES}),
article_rows AS (
  SELECT row_number() OVER () AS rid, page_id, title, text, {TOKENS_EXPR} AS tokens FROM articles
)"""


def _featurized(rows_ctes: str, width: int = 262144) -> str:
    """CTEs ending in ``featurized(rid, page_id, title, text, tokens, features)``."""
    return f"""{rows_ctes},
row_tokens AS (SELECT rid, unnest(list_distinct(tokens)) AS tok FROM article_rows),
{MURMUR3_CTES},
buckets AS (
  SELECT rid, list_sort(list_distinct(list((h % {width})::INTEGER))) AS features
  FROM mm_hash GROUP BY rid
),
featurized AS (
  SELECT r.rid, r.page_id, r.title, r.text, r.tokens,
         coalesce(b.features, []::INTEGER[]) AS features
  FROM article_rows r LEFT JOIN buckets b USING (rid)
)"""


def _jaccard_distance(a: str, b: str) -> str:
    inter = f"length(list_intersect({a}, {b}))"
    union = f"(length({a}) + length({b}) - {inter})"
    return f"(CASE WHEN {union} = 0 THEN 0.0 ELSE 1.0 - {inter}::DOUBLE / {union} END)"


MINHASH_COEFFICIENTS = (
    (1562431131, 117392763),
    (1467211249, 102948884),
    (1839204121, 7364901),
    (954321087, 1432598765),
    (1288830023, 600418551),
)

_SIGNATURE = "[" + ", ".join(
    f"list_min(list_transform(features, lambda i: ((1 + i::BIGINT) * {a} + {b}) % 2038074743))"
    for a, b in MINHASH_COEFFICIENTS
) + "]"

_SIGNED = f"""signed AS (
  SELECT rid, page_id, title, features,
         CASE WHEN length(features) > 0 THEN {_SIGNATURE} END AS signature
  FROM featurized
)"""

_LSH_PAIRS = f"""{_featurized(DISTINCT_ROWS_CTES)},
{_SIGNED},
lsh_pairs AS (
  SELECT DISTINCT
    CASE WHEN x.page_id < y.page_id THEN x.page_id ELSE y.page_id END AS page_id_a,
    CASE WHEN x.page_id < y.page_id THEN x.title ELSE y.title END AS title_a,
    CASE WHEN x.page_id < y.page_id THEN y.page_id ELSE x.page_id END AS page_id_b,
    CASE WHEN x.page_id < y.page_id THEN y.title ELSE x.title END AS title_b,
    {_jaccard_distance('x.features', 'y.features')} AS jaccardDist
  FROM signed x JOIN signed y ON x.rid < y.rid
  WHERE x.signature IS NOT NULL AND y.signature IS NOT NULL AND x.page_id <> y.page_id
    AND list_bool_or(list_transform(range(1, 6), lambda j: x.signature[j] = y.signature[j]))
    AND {_jaccard_distance('x.features', 'y.features')} < 0.3
)"""

_EXACT_HASHED = f"""{_featurized(DISTINCT_ROWS_CTES)},
exact_pairs AS (
  SELECT DISTINCT least(x.page_id, y.page_id) AS page_id_a, greatest(x.page_id, y.page_id) AS page_id_b,
         {_jaccard_distance('x.features', 'y.features')} AS jaccardDist,
         length(x.features) > 0 AND length(y.features) > 0 AS nonempty
  FROM featurized x JOIN featurized y ON x.rid < y.rid AND x.page_id <> y.page_id
  WHERE {_jaccard_distance('x.features', 'y.features')} <= 0.3
)"""

REVISION_TEXT_SQL = "SELECT id, revision[1].text AS text FROM dump_pages"

NORMALIZE_PAGES_SQL = f"WITH {PAGES_CTE} SELECT page_id, title, ns, text FROM pages"

NAMESPACE_FILTER_SQL = f"WITH {PAGES_CTE} SELECT page_id, title, ns, text FROM pages WHERE ns = 0"

TEXT_LENGTH_FILTER_SQL = (
    f"WITH {PAGES_CTE} SELECT page_id, title, ns, text FROM pages "
    "WHERE text IS NOT NULL AND length(trim(text, ' ')) >= 50"
)

REDIRECT_FILTER_SQL = (
    f"WITH {PAGES_CTE} SELECT page_id, title, ns, text FROM pages "
    "WHERE text IS NOT NULL AND NOT starts_with(upper(trim(text, ' ')), '#REDIRECT')"
)

ARTICLES_SQL = f"WITH {PAGES_CTE} SELECT page_id, title, text FROM pages WHERE {ARTICLE_RULES}"

ARTICLES_WITH_REDIRECTS_SQL = (
    f"WITH {PAGES_CTE} SELECT page_id, title, text FROM pages "
    "WHERE ns = 0 AND text IS NOT NULL AND length(trim(text, ' ')) >= 50"
)

INGEST_FILTER_REPORT_SQL = f"""WITH {PAGES_CTE},
labelled AS (
  SELECT CASE
    WHEN ns IS NULL OR ns <> 0 THEN 'namespace'
    WHEN text IS NULL THEN 'no_text'
    WHEN length(trim(text, ' ')) < 50 THEN 'too_short'
    WHEN starts_with(upper(trim(text, ' ')), '#REDIRECT') THEN 'redirect'
    ELSE 'kept' END AS reason
  FROM pages
),
reasons AS (SELECT unnest(['namespace', 'no_text', 'too_short', 'redirect', 'kept']) AS reason)
SELECT r.reason, count(l.reason)::BIGINT AS pages
FROM reasons r LEFT JOIN labelled l USING (reason) GROUP BY r.reason"""

REGEX_TOKENS_SQL = f"WITH {ARTICLE_ROWS_CTES} SELECT page_id, title, tokens FROM article_rows"

UNTOKENIZABLE_ARTICLES_SQL = f"""WITH {DISTINCT_ROWS_CTES}
SELECT page_id, title, length(text)::INTEGER AS chars FROM article_rows WHERE length(tokens) = 0"""

HASHED_FEATURES_SQL = f"WITH {_featurized(ARTICLE_ROWS_CTES)} SELECT page_id, title, features FROM featurized"

FEATURIZE_SQL = (
    f"WITH {_featurized(ARTICLE_ROWS_CTES)} SELECT page_id, title, tokens, features FROM featurized"
)

MINHASH_SIGNATURES_SQL = f"""WITH {_featurized(ARTICLE_ROWS_CTES)},
{_SIGNED}
SELECT page_id, title, signature FROM signed"""

VOCABULARY_SQL = f"""WITH {ARTICLE_ROWS_CTES},
distinct_tokens AS (SELECT DISTINCT unnest(tokens) AS token FROM article_rows)
SELECT token, (row_number() OVER (ORDER BY token) - 1)::BIGINT AS token_id FROM distinct_tokens"""

VOCABULARY_ENCODE_SQL = f"""WITH {ARTICLE_ROWS_CTES},
distinct_tokens AS (SELECT DISTINCT unnest(tokens) AS token FROM article_rows),
vocab AS (SELECT token, (row_number() OVER (ORDER BY token) - 1)::BIGINT AS token_id FROM distinct_tokens),
row_tokens AS (SELECT DISTINCT rid, unnest(tokens) AS token FROM article_rows),
encoded AS (
  SELECT rid, list_sort(list(token_id)) AS token_ids FROM row_tokens JOIN vocab USING (token) GROUP BY rid
)
SELECT r.page_id, r.title, coalesce(e.token_ids, []::BIGINT[]) AS token_ids
FROM article_rows r LEFT JOIN encoded e USING (rid)"""

LSH_BUCKET_SIZES_SQL = f"""WITH {_featurized(DISTINCT_ROWS_CTES)},
{_SIGNED},
positions AS (
  SELECT rid, unnest(range(1, 6)) AS j, signature FROM signed WHERE signature IS NOT NULL
)
SELECT j::INTEGER AS hash_table, signature[j] AS bucket, count(*)::BIGINT AS articles
FROM positions GROUP BY j, signature[j] HAVING count(*) >= 2"""

LSH_SIMILARITY_JOIN_SQL = f"WITH {_LSH_PAIRS} SELECT * FROM lsh_pairs"

PAIR_KEYS_SQL = f"WITH {_LSH_PAIRS} SELECT DISTINCT page_id_a, page_id_b FROM lsh_pairs"

PAIR_SUMMARY_SQL = f"""WITH {_LSH_PAIRS}
SELECT count(*)::BIGINT AS n_pairs, avg(jaccardDist) AS mean_distance, min(jaccardDist) AS min_distance
FROM lsh_pairs"""

CLOSEST_PAIRS_SQL = f"""WITH {_LSH_PAIRS}
SELECT (row_number() OVER (ORDER BY jaccardDist, page_id_a, page_id_b, title_a NULLS FIRST,
        title_b NULLS FIRST))::INTEGER AS rank,
       page_id_a, title_a, page_id_b, title_b, jaccardDist
FROM lsh_pairs
ORDER BY rank LIMIT 100"""

EXACT_HASHED_JOIN_SQL = f"WITH {_EXACT_HASHED} SELECT page_id_a, page_id_b, jaccardDist FROM exact_pairs"

EXACT_SIMILARITY_JOIN_SQL = f"""WITH {DISTINCT_ROWS_CTES},
word_sets AS (SELECT rid, page_id, list_distinct(tokens) AS words FROM article_rows)
SELECT DISTINCT least(x.page_id, y.page_id) AS page_id_a, greatest(x.page_id, y.page_id) AS page_id_b,
       {_jaccard_distance('x.words', 'y.words')} AS jaccardDist
FROM word_sets x JOIN word_sets y ON x.rid < y.rid AND x.page_id <> y.page_id
WHERE {_jaccard_distance('x.words', 'y.words')} <= 0.3"""

LSH_MISSED_PAIRS_SQL = f"""WITH {_LSH_PAIRS},
exact_pairs AS (
  SELECT least(x.page_id, y.page_id) AS page_id_a, greatest(x.page_id, y.page_id) AS page_id_b,
         min({_jaccard_distance('x.features', 'y.features')}) AS jaccardDist
  FROM featurized x JOIN featurized y ON x.rid < y.rid AND x.page_id <> y.page_id
  WHERE length(x.features) > 0 AND length(y.features) > 0
    AND {_jaccard_distance('x.features', 'y.features')} <= 0.3
  GROUP BY 1, 2
)
SELECT e.page_id_a, e.page_id_b, e.jaccardDist,
       CASE WHEN e.jaccardDist >= 0.3 THEN 'at_threshold' ELSE 'no_collision' END AS reason
FROM exact_pairs e ANTI JOIN (SELECT DISTINCT page_id_a, page_id_b FROM lsh_pairs) f
  USING (page_id_a, page_id_b)"""

_REPORTED = """reported AS (
  SELECT *, least(page_a, page_b) AS page_id_a, greatest(page_a, page_b) AS page_id_b
  FROM dup_reports WHERE page_b IS NOT NULL AND page_a <> page_b
)"""

_MERGED = """merged AS (
  SELECT DISTINCT page_id_a, page_id_b FROM reported
  WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'merged'
)"""

CANONICAL_PAIRS_SQL = f"""WITH {_REPORTED},
titles AS (SELECT id, min(title) AS title FROM dump_pages GROUP BY id),
counted AS (SELECT page_id_a, page_id_b, count(*)::BIGINT AS reports FROM reported GROUP BY 1, 2)
SELECT c.page_id_a, ta.title AS title_a, c.page_id_b, tb.title AS title_b, c.reports
FROM counted c LEFT JOIN titles ta ON ta.id = c.page_id_a LEFT JOIN titles tb ON tb.id = c.page_id_b"""

PAIR_CONFUSION_SQL = f"""WITH {_LSH_PAIRS},
{_REPORTED},
{_MERGED},
found AS (SELECT DISTINCT page_id_a, page_id_b FROM lsh_pairs)
SELECT coalesce(f.page_id_a, m.page_id_a) AS page_id_a, coalesce(f.page_id_b, m.page_id_b) AS page_id_b,
       CASE WHEN f.page_id_a IS NOT NULL AND m.page_id_a IS NOT NULL THEN 'tp'
            WHEN f.page_id_a IS NOT NULL THEN 'fp' ELSE 'fn' END AS label
FROM found f FULL OUTER JOIN merged m USING (page_id_a, page_id_b)"""

PRECISION_RECALL_F1_SQL = f"""WITH {_LSH_PAIRS},
{_REPORTED},
{_MERGED},
found AS (SELECT DISTINCT page_id_a, page_id_b FROM lsh_pairs),
labelled AS (
  SELECT f.page_id_a IS NOT NULL AS is_found, m.page_id_a IS NOT NULL AS is_true
  FROM found f FULL OUTER JOIN merged m USING (page_id_a, page_id_b)
),
counts AS (
  SELECT count(*) FILTER (WHERE is_found AND is_true)::BIGINT AS tp,
         count(*) FILTER (WHERE is_found AND NOT is_true)::BIGINT AS fp,
         count(*) FILTER (WHERE is_true AND NOT is_found)::BIGINT AS fn
  FROM labelled
),
scored AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fp = 0 THEN NULL WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM counts
)
SELECT precision, recall,
  CASE WHEN precision IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
       ELSE 2 * precision * recall / (precision + recall) END AS f1,
  tp, fp, fn
FROM scored"""

JACCARD_SCORES_SQL = f"""WITH {_featurized(DISTINCT_ROWS_CTES)}
SELECT r.report_id, r.page_a, r.page_b,
  CASE WHEN length(a.features) + length(b.features) = 0 THEN 1.0
       ELSE length(list_intersect(a.features, b.features))::DOUBLE
            / (length(a.features) + length(b.features) - length(list_intersect(a.features, b.features))) END
    AS similarity,
  {_jaccard_distance('a.features', 'b.features')} AS distance
FROM dup_reports r JOIN featurized a ON a.page_id = r.page_a JOIN featurized b ON b.page_id = r.page_b
WHERE r.page_b IS NOT NULL"""

REPORT_VERIFICATION_SQL = f"""WITH {_featurized(DISTINCT_ROWS_CTES)},
{_REPORTED},
counted AS (
  SELECT page_id_a, page_id_b, count(*)::BIGINT AS reports,
         bool_or(coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'merged', false)) AS merged
  FROM reported GROUP BY 1, 2
),
dist AS (
  SELECT c.page_id_a, c.page_id_b, min({_jaccard_distance('a.features', 'b.features')}) AS jaccardDist
  FROM counted c JOIN featurized a ON a.page_id = c.page_id_a JOIN featurized b ON b.page_id = c.page_id_b
  GROUP BY 1, 2
)
SELECT c.page_id_a, c.page_id_b, c.reports, c.merged, d.jaccardDist, d.jaccardDist < 0.3 AS near_duplicate
FROM counted c LEFT JOIN dist d USING (page_id_a, page_id_b)"""

DUPLICATE_GROUPS_SQL = f"""WITH RECURSIVE {_EXACT_HASHED.replace('<= 0.3', '< 0.3')},
edges AS (
  SELECT page_id_a AS u, page_id_b AS v FROM exact_pairs WHERE nonempty
  UNION SELECT page_id_b, page_id_a FROM exact_pairs WHERE nonempty
),
reach(node, comp) AS (
  SELECT u, u FROM edges
  UNION
  SELECT e.v, r.comp FROM reach r JOIN edges e ON e.u = r.node
),
groups AS (SELECT node, min(comp) AS group_id FROM reach GROUP BY node)
SELECT node AS page_id, group_id, (count(*) OVER (PARTITION BY group_id))::BIGINT AS group_size
FROM groups"""

ACCURACY_METRICS_SCAN_SQL = """SELECT metrics_id, path,
  (body::JSON ->> 'skipped')::BOOLEAN AS skipped,
  body::JSON ->> 'reason' AS reason,
  (body::JSON ->> 'n_docs')::BIGINT AS n_docs,
  (body::JSON ->> 'n_ground_truth_pairs')::BIGINT AS n_ground_truth_pairs,
  (body::JSON ->> 'n_lsh_pairs')::BIGINT AS n_lsh_pairs,
  (body::JSON ->> 'precision')::DOUBLE AS precision,
  (body::JSON ->> 'recall')::DOUBLE AS recall,
  (body::JSON ->> 'f1')::DOUBLE AS f1,
  (body::JSON ->> 'tp')::BIGINT AS tp,
  (body::JSON ->> 'fp')::BIGINT AS fp,
  (body::JSON ->> 'fn')::BIGINT AS fn
FROM run_metrics
WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND list_contains(json_keys(body::JSON), 'skipped')"""

SCALING_RUNS_SCAN_SQL = """WITH envelopes AS (
  SELECT metrics_id, path, body::JSON AS doc FROM run_metrics
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND list_contains(json_keys(body::JSON), 'scaling_runs')
    AND json_type(body::JSON, '$.scaling_runs') = 'ARRAY'
),
runs AS (
  SELECT metrics_id, path, doc ->> 'input' AS input,
         unnest(range(0, json_array_length(doc, '$.scaling_runs')::BIGINT)) AS i, doc
  FROM envelopes
)
SELECT metrics_id, path, input, (i + 1)::INTEGER AS run_no,
  (doc -> '$.scaling_runs' -> i::INTEGER ->> 'sample_fraction')::DOUBLE AS sample_fraction,
  (doc -> '$.scaling_runs' -> i::INTEGER ->> 'n_docs')::BIGINT AS n_docs,
  (doc -> '$.scaling_runs' -> i::INTEGER ->> 'n_candidate_pairs')::BIGINT AS n_candidate_pairs,
  (doc -> '$.scaling_runs' -> i::INTEGER ->> 'time_ingest_sample_sec')::DOUBLE AS time_ingest_sample_sec,
  (doc -> '$.scaling_runs' -> i::INTEGER ->> 'time_featurize_sec')::DOUBLE AS time_featurize_sec,
  (doc -> '$.scaling_runs' -> i::INTEGER ->> 'time_lsh_join_sec')::DOUBLE AS time_lsh_join_sec,
  (doc -> '$.scaling_runs' -> i::INTEGER ->> 'time_total_sec')::DOUBLE AS time_total_sec
FROM runs"""


def result_sql_by_job() -> dict[str, str]:
    """Job name to DuckDB SQL, for the jobs whose result SQL can state exactly."""
    return {
        "revision_text": REVISION_TEXT_SQL,
        "normalize_pages": NORMALIZE_PAGES_SQL,
        "namespace_filter": NAMESPACE_FILTER_SQL,
        "text_length_filter": TEXT_LENGTH_FILTER_SQL,
        "redirect_filter": REDIRECT_FILTER_SQL,
        "articles": ARTICLES_SQL,
        "articles_with_redirects": ARTICLES_WITH_REDIRECTS_SQL,
        "ingest_filter_report": INGEST_FILTER_REPORT_SQL,
        "regex_tokens": REGEX_TOKENS_SQL,
        "untokenizable_articles": UNTOKENIZABLE_ARTICLES_SQL,
        "hashed_features": HASHED_FEATURES_SQL,
        "featurize": FEATURIZE_SQL,
        "minhash_signatures": MINHASH_SIGNATURES_SQL,
        "vocabulary": VOCABULARY_SQL,
        "vocabulary_encode": VOCABULARY_ENCODE_SQL,
        "lsh_bucket_sizes": LSH_BUCKET_SIZES_SQL,
        "lsh_similarity_join": LSH_SIMILARITY_JOIN_SQL,
        "find_near_duplicates": LSH_SIMILARITY_JOIN_SQL,
        "pairs_parquet_roundtrip": LSH_SIMILARITY_JOIN_SQL,
        "pair_keys": PAIR_KEYS_SQL,
        "pair_summary": PAIR_SUMMARY_SQL,
        "closest_pairs": CLOSEST_PAIRS_SQL,
        "exact_hashed_join": EXACT_HASHED_JOIN_SQL,
        "exact_similarity_join": EXACT_SIMILARITY_JOIN_SQL,
        "lsh_missed_pairs": LSH_MISSED_PAIRS_SQL,
        "canonical_pairs": CANONICAL_PAIRS_SQL,
        "pair_confusion": PAIR_CONFUSION_SQL,
        "precision_recall_f1": PRECISION_RECALL_F1_SQL,
        "jaccard_scores": JACCARD_SCORES_SQL,
        "report_verification": REPORT_VERIFICATION_SQL,
        "duplicate_groups": DUPLICATE_GROUPS_SQL,
        "accuracy_metrics_scan": ACCURACY_METRICS_SCAN_SQL,
        "scaling_runs_scan": SCALING_RUNS_SCAN_SQL,
    }
