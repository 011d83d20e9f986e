"""Each table-level plan against a DuckDB statement of what it returns."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_dir
from duck import run_sql
from keyfold.plans import callbacks, dictionary, orders, purchases, sales_reports, text, vocabulary

CASES = [
    (purchases.project_fields, purchases.PROJECT_FIELDS_SQL),
    (purchases.drop_non_numeric, purchases.DROP_NON_NUMERIC_SQL),
    (purchases.sales_by_category, purchases.SALES_BY_CATEGORY_SQL),
    (purchases.sales_by_store, purchases.SALES_BY_STORE_SQL),
    (purchases.sales_by_day, purchases.SALES_BY_DAY_SQL),
    (purchases.sales_by_payment, purchases.SALES_BY_PAYMENT_SQL),
    (purchases.sales_by_category_cents, purchases.SALES_BY_CATEGORY_CENTS_SQL),
    (purchases.sales_whole_units, purchases.SALES_WHOLE_UNITS_SQL),
    (purchases.rejected_purchase_lines, purchases.REJECTED_PURCHASE_LINES_SQL),
    (purchases.purchase_load_report, purchases.PURCHASE_LOAD_REPORT_SQL),
    (purchases.purchase_log_word_count, purchases.PURCHASE_LOG_WORD_COUNT_SQL),
    (purchases.register_file_latency, purchases.REGISTER_FILE_LATENCY_SQL),
    (purchases.late_register_lines, purchases.LATE_REGISTER_LINES_SQL),
    (purchases.sales_by_category_and_day, purchases.SALES_BY_CATEGORY_AND_DAY_SQL),
    (purchases.store_category_matrix, purchases.STORE_CATEGORY_MATRIX_SQL),
    (dictionary.dictionary_headword_stats, dictionary.DICTIONARY_HEADWORD_STATS_SQL),
    (dictionary.merge_dictionary, dictionary.MERGE_DICTIONARY_SQL),
    (dictionary.explode_list, dictionary.EXPLODE_LIST_SQL),
    (dictionary.concat_by_key, dictionary.CONCAT_BY_KEY_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_double, text.WORD_COUNT_DOUBLE_SQL),
    (text.explode_tokens, text.EXPLODE_TOKENS_SQL),
    (text.document_word_count, text.DOCUMENT_WORD_COUNT_SQL),
    (text.document_line_offsets, text.DOCUMENT_LINE_OFFSETS_SQL),
    (sales_reports.daily_sales_restatements, sales_reports.DAILY_SALES_RESTATEMENTS_SQL),
    (sales_reports.payment_mix_by_day, sales_reports.PAYMENT_MIX_BY_DAY_SQL),
    (sales_reports.missing_decimal_points, sales_reports.MISSING_DECIMAL_POINTS_SQL),
    (sales_reports.category_spelling_map, sales_reports.CATEGORY_SPELLING_MAP_SQL),
    (sales_reports.like_for_like_sales, sales_reports.LIKE_FOR_LIKE_SALES_SQL),
    (sales_reports.missing_store_days, sales_reports.MISSING_STORE_DAYS_SQL),
    (sales_reports.refunds_without_sale, sales_reports.REFUNDS_WITHOUT_SALE_SQL),
    (vocabulary.corpus_search_index, vocabulary.CORPUS_SEARCH_INDEX_SQL),
    (vocabulary.next_word_shares, vocabulary.NEXT_WORD_SHARES_SQL),
    (vocabulary.missing_headwords, vocabulary.MISSING_HEADWORDS_SQL),
    (orders.sum_by_key, orders.SUM_BY_KEY_SQL),
    (callbacks.flat_map, callbacks.FLAT_MAP_SQL),
    (callbacks.map_reduce, callbacks.MAP_REDUCE_SQL),
    (callbacks.reduce_groups, callbacks.REDUCE_GROUPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, plan, sql, folder):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    actual = [tuple(r) for r in plan(spark, tables).collect()]
    expected = run_sql(tables, sql)
    assert_same_rows(actual, expected)
