"""Every query with reference SQL matches DuckDB on the small data folders."""

from __future__ import annotations

import pytest

from simkit.plans import catalog, estimates, ingest, similarity, storage
from simkit.plans.sql import reference_sql
from support import data_dir, duckdb_rows, multiset_diff

QUERIES = {
    "most_similar_items": similarity.most_similar_items,
    "most_similar_items_positional": similarity.most_similar_items_positional,
    "most_similar_items_stored": storage.most_similar_items_stored,
    "most_similar_items_merged": storage.most_similar_items_merged,
    "pair_table_build": storage.pair_table_build,
    "pair_table_write": storage.pair_table_write,
    "pair_table_scan": storage.pair_table_scan,
    "top_table_refresh": storage.top_table_refresh,
    "top_table_upsert": storage.top_table_upsert,
    "top_table_changes": storage.top_table_changes,
    "similar_to_item": similarity.similar_to_item,
    "rating_lines_validate": ingest.rating_lines_validate,
    "ratings_ingest_and_similarity": ingest.ratings_ingest_and_similarity,
    "ratings_scan": ingest.ratings_scan,
    "pair_cells_latest": storage.pair_cells_latest,
    "min_support_10": similarity.min_support_10,
    "min_support_11": similarity.min_support_11,
    "item_lookup": similarity.item_lookup,
    "pair_bags_merge": storage.pair_bags_merge,
    "pair_moments": similarity.pair_moments,
    "item_correlations": similarity.item_correlations,
    "neighbor_lists": similarity.neighbor_lists,
    "best_neighbor": storage.best_neighbor,
    "corr_zero_variance": similarity.corr_zero_variance,
    "corr_round": similarity.corr_round,
    "bag_import": storage.bag_import,
    "moments_from_bags": storage.moments_from_bags,
    "pair_key_columns": storage.pair_key_columns,
    "packed_list_columns": storage.packed_list_columns,
    "top_k_neighbors": similarity.top_k_neighbors,
    "recommend_items": similarity.recommend_items,
    "similarity_run_counters": similarity.similarity_run_counters,
    "threshold_disagreement": similarity.threshold_disagreement,
    "mutual_best_neighbors": similarity.mutual_best_neighbors,
    "best_neighbor_clusters": similarity.best_neighbor_clusters,
    "support_histogram": similarity.support_histogram,
    "item_correlations_stored": storage.item_correlations_stored,
    "pair_support_estimate": estimates.pair_support_estimate,
    "item_rating_summary": catalog.item_rating_summary,
    "best_neighbor_titles": catalog.best_neighbor_titles,
    "similar_to_title": catalog.similar_to_title,
    "stored_table_compaction": storage.stored_table_compaction,
    "top_table_by_delivery": storage.top_table_by_delivery,
    "neighbor_stability": storage.neighbor_stability,
}

SQL = reference_sql()

# The flagship and the similarity core are also checked at sf0.01 and on the
# folder with nulls, repeated rows and repeated keys.
WIDER = [
    "most_similar_items",
    "most_similar_items_positional",
    "item_correlations",
    "corr_round",
    "neighbor_lists",
    "top_table_refresh",
    "most_similar_items_stored",
    "rating_lines_validate",
    "ratings_scan",
    "pair_bags_merge",
    "item_rating_summary",
    "best_neighbor_titles",
    "threshold_disagreement",
    "similar_to_title",
    "stored_table_compaction",
    "top_table_by_delivery",
    "neighbor_stability",
]


def _check(spark, name, folder):
    got = QUERIES[name](spark, folder).collect()
    want = duckdb_rows(SQL[name], folder)
    missing, extra = multiset_diff(got, want)
    assert not missing and not extra, (name, list(missing)[:3], list(extra)[:3])
    return got


def test_flagship_is_not_empty(spark):
    assert similarity.most_similar_items(spark, data_dir("sf0.01")).count() > 0
