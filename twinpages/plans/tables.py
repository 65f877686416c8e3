"""Jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``dump_pages``, ``page_xml``, ``dup_reports``, ``snippets``,
``run_metrics``) and returns the job's result as a DataFrame. Jobs that
write results (pair folders, CSV exports, metrics files, article tables)
write under the session's checkpoint folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinpages.functions.hashing import DEFAULT_NUM_FEATURES
from twinpages.operators import articles as art
from twinpages.operators import pairs as prs
from twinpages.operators import snippets as snp
from twinpages.operators.features import (
    featurize,
    untokenizable_articles as untokenizable,
    vocabulary as build_vocabulary,
    vocabulary_encode as encode_with_vocabulary,
    with_tokens,
)
from twinpages.operators.lsh import bucket_sizes, candidate_pairs, signatures
from twinpages.plans import evaluation as ev
from twinpages.plans import near_duplicates as nd
from twinpages.plans.ingest import store_pages, stored_articles
from twinpages.session import materialize, scratch_path
from twinpages.sources import dump_xml, metrics
from twinpages.sources.pair_files import (
    read_pairs_parquet,
    write_json_record,
    write_pairs_parquet,
    write_scaling_envelope,
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "dump_pages")


def _articles(spark, tables_dir, **kw):
    return art.pages_to_articles(_pages(spark, tables_dir), **kw)


def _featurized(spark, tables_dir):
    """``page_id, title, features`` of distinct articles, for the pair jobs."""
    return nd.featurized_distinct(_articles(spark, tables_dir))


def _featurized_rows(spark, tables_dir):
    """Distinct ``(page_id, title, text)`` articles with features, one row each."""
    return nd.featurized_rows(_articles(spark, tables_dir))


# Ingest: page rows to articles.

def revision_text(spark, tables_dir):
    pages = _pages(spark, tables_dir)
    return pages.select("id", art.revision_text(pages).alias("text"))


def normalize_pages(spark, tables_dir):
    return art.normalize_pages(_pages(spark, tables_dir))


def namespace_filter(spark, tables_dir):
    return art.namespace_filter(normalize_pages(spark, tables_dir))


def text_length_filter(spark, tables_dir):
    return art.text_length_filter(normalize_pages(spark, tables_dir))


def redirect_filter(spark, tables_dir):
    return art.redirect_filter(normalize_pages(spark, tables_dir))


def articles(spark, tables_dir):
    return _articles(spark, tables_dir)


def articles_with_redirects(spark, tables_dir):
    return _articles(spark, tables_dir, drop_redirects=False)


def sample_articles(spark, tables_dir):
    return art.sample_articles(_articles(spark, tables_dir), 0.05, seed=42)


def ingest_filter_report(spark, tables_dir):
    return art.ingest_filter_report(_pages(spark, tables_dir))


# Features and signatures.

def regex_tokens(spark, tables_dir):
    return with_tokens(_articles(spark, tables_dir)).select("page_id", "title", "tokens")


def hashed_features(spark, tables_dir):
    return featurize(_articles(spark, tables_dir)).select("page_id", "title", "features")


def featurize_articles(spark, tables_dir):
    return featurize(_articles(spark, tables_dir)).select("page_id", "title", "tokens", "features")


def vocabulary(spark, tables_dir):
    return build_vocabulary(with_tokens(_articles(spark, tables_dir)))


def vocabulary_encode(spark, tables_dir):
    tokenized = with_tokens(_articles(spark, tables_dir))
    return encode_with_vocabulary(tokenized, build_vocabulary(tokenized))


def untokenizable_articles(spark, tables_dir):
    return untokenizable(_articles(spark, tables_dir))


def minhash_signatures(spark, tables_dir):
    return signatures(featurize(_articles(spark, tables_dir)))


def lsh_bucket_sizes(spark, tables_dir):
    return bucket_sizes(signatures(_featurized_rows(spark, tables_dir)))


def lsh_candidate_pairs(spark, tables_dir):
    return candidate_pairs(signatures(_featurized_rows(spark, tables_dir)))


# Similarity joins.

def lsh_similarity_join(spark, tables_dir):
    return _lsh_pairs(spark, tables_dir)


def exact_hashed_join(spark, tables_dir):
    return nd.exact_hashed_pairs(_featurized(spark, tables_dir))


def exact_similarity_join(spark, tables_dir):
    return nd.exact_word_pairs(materialize(nd.word_sets(_articles(spark, tables_dir)), "word-sets"))


def duplicate_groups(spark, tables_dir):
    return nd.duplicate_groups(_featurized(spark, tables_dir))


def draft_copies(spark, tables_dir):
    return nd.draft_copies(_pages(spark, tables_dir))


# Main job and its variants.

def find_near_duplicates(spark, tables_dir):
    output = scratch_path(spark, "near-duplicates")
    nd.run_near_duplicates(_pages(spark, tables_dir), output)
    return read_pairs_parquet(spark, output)


def find_near_duplicates_sampled(spark, tables_dir):
    output = scratch_path(spark, "near-duplicates-sampled")
    nd.run_near_duplicates(_pages(spark, tables_dir), output, sample_fraction=0.05)
    return read_pairs_parquet(spark, output)


def xml_articles(spark, tables_dir):
    """Write the article table and the quarantine of malformed elements; return the articles."""
    elements = dump_xml.distinct_elements(read_table(spark, tables_dir, "page_xml"))
    output = scratch_path(spark, "xml-articles")
    store_pages(elements, output, {"shard": "string", "offset": "bigint"})
    return stored_articles(spark, output)


def find_near_duplicates_xml(spark, tables_dir):
    output = scratch_path(spark, "near-duplicates-xml")
    write_pairs_parquet(nd.find_near_duplicates(xml_articles(spark, tables_dir)), output)
    return read_pairs_parquet(spark, output)


def combined_sources_near_duplicates(spark, tables_dir):
    both = _articles(spark, tables_dir).unionByName(xml_articles(spark, tables_dir))
    return nd.find_near_duplicates(both)


# XML scans.

def xml_page_scan(spark, tables_dir):
    return dump_xml.scan_page_table(read_table(spark, tables_dir, "page_xml"))


def xml_corrupt_pages(spark, tables_dir):
    output = scratch_path(spark, "quarantine")
    dump_xml.corrupt_elements(read_table(spark, tables_dir, "page_xml")).write.mode(
        "overwrite"
    ).parquet(output)
    return spark.read.parquet(output)


# Evaluation and profiling.

def accuracy_evaluation(spark, tables_dir):
    record = ev.accuracy_evaluation(_articles(spark, tables_dir))
    write_json_record(record, scratch_path(spark, "accuracy"))
    return record


def accuracy_evaluation_sampled(spark, tables_dir):
    """The accuracy check on 5% of the articles, skipped if that is over 5,000."""
    record = ev.accuracy_evaluation(_articles(spark, tables_dir), sample_fraction=0.05, max_docs=5_000)
    write_json_record(record, scratch_path(spark, "accuracy-sampled"))
    return record


def run_profile(spark, tables_dir):
    return ev.run_profile(_pages(spark, tables_dir))


def scaling_study(spark, tables_dir):
    path = f"{tables_dir.rstrip('/')}/dump_pages.parquet"
    runs = ev.scaling_study(_pages(spark, tables_dir))
    write_scaling_envelope(runs, path, scratch_path(spark, "scaling"))
    return runs


def lsh_missed_pairs(spark, tables_dir):
    featurized = materialize(_featurized(spark, tables_dir), "features")
    return ev.lsh_missed_pairs(featurized, nd.FIVE_TABLES)


def lsh_parameter_sweep(spark, tables_dir):
    return ev.lsh_parameter_sweep(_featurized(spark, tables_dir), num_features=DEFAULT_NUM_FEATURES)


def hashing_width_effect(spark, tables_dir):
    return ev.hashing_width_effect(nd.word_sets(_articles(spark, tables_dir)))


def lsh_recall_by_similarity(spark, tables_dir):
    return ev.lsh_recall_by_similarity(materialize(_featurized(spark, tables_dir), "features"))


def lsh_band_tuning(spark, tables_dir):
    return ev.lsh_band_tuning(_featurized(spark, tables_dir), num_features=DEFAULT_NUM_FEATURES)


# Pair reports.

def _lsh_pairs(spark, tables_dir):
    return nd.lsh_pairs(_featurized(spark, tables_dir), nd.FIVE_TABLES)


def pair_keys(spark, tables_dir):
    return prs.pair_keys(_lsh_pairs(spark, tables_dir))


def pair_summary(spark, tables_dir):
    return nd.lsh_pair_groups(_featurized(spark, tables_dir), nd.FIVE_TABLES).summary()


def closest_pairs(spark, tables_dir):
    return nd.lsh_pair_groups(_featurized(spark, tables_dir), nd.FIVE_TABLES).closest()


def pairs_parquet_roundtrip(spark, tables_dir):
    output = scratch_path(spark, "pairs-parquet")
    write_pairs_parquet(_lsh_pairs(spark, tables_dir), output, num_files=4)
    return read_pairs_parquet(spark, output)


def _reports(spark, tables_dir):
    return read_table(spark, tables_dir, "dup_reports")


def _reported_articles(spark, tables_dir):
    return prs.reported_articles(_articles(spark, tables_dir), _reports(spark, tables_dir))


def canonical_pairs(spark, tables_dir):
    return prs.canonical_pairs(_reports(spark, tables_dir), _pages(spark, tables_dir))


def pair_confusion(spark, tables_dir):
    found = prs.pair_keys(_lsh_pairs(spark, tables_dir))
    return prs.pair_confusion(found, prs.merged_pairs(_reports(spark, tables_dir)))


def precision_recall_f1(spark, tables_dir):
    found = prs.pair_keys(_lsh_pairs(spark, tables_dir))
    return prs.precision_recall_f1(found, prs.merged_pairs(_reports(spark, tables_dir)))


def jaccard_scores(spark, tables_dir):
    return prs.jaccard_scores(_reports(spark, tables_dir), nd.featurized_rows(_reported_articles(spark, tables_dir)))


def pair_overlap(spark, tables_dir):
    distinct = art.distinct_articles(_reported_articles(spark, tables_dir))
    return prs.pair_overlap(_reports(spark, tables_dir), distinct)


def report_verification(spark, tables_dir):
    return prs.report_verification(
        _reports(spark, tables_dir), _pages(spark, tables_dir), nd.featurized_distinct(_reported_articles(spark, tables_dir))
    )


# Comparison sessions.

def _snippets(spark, tables_dir):
    return read_table(spark, tables_dir, "snippets")


def whitespace_word_sets(spark, tables_dir):
    return snp.whitespace_word_sets(_snippets(spark, tables_dir))


def text_comparison(spark, tables_dir):
    return snp.text_comparison(_snippets(spark, tables_dir))


def snippet_pair_overlap(spark, tables_dir):
    return snp.snippet_pair_overlap(_snippets(spark, tables_dir))


# Saved metrics.

def accuracy_metrics_scan(spark, tables_dir):
    return metrics.accuracy_metrics_scan(read_table(spark, tables_dir, "run_metrics"))


def scaling_runs_scan(spark, tables_dir):
    return metrics.scaling_runs_scan(read_table(spark, tables_dir, "run_metrics"))

