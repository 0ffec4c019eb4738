"""Properties of the physical plans: JVM-only expressions, no single-task windows, pushdown and pruning."""

import re

import pytest

from quarry.plans import cipher_jobs, table_jobs, text_jobs

LAZY_JOBS = [
    text_jobs.word_stats_report,
    text_jobs.char_stats_report,
    text_jobs.doc_word_stats,
    text_jobs.top_words,
    text_jobs.tokenize_lines,
    text_jobs.dictionary_word_hits,
    text_jobs.approx_distinct_words_per_doc,
    cipher_jobs.cipher_letter_ranks,
    cipher_jobs.cipher_candidate_keys,
    cipher_jobs.cipher_key_hits,
    cipher_jobs.crack_cipher_corpus,
    table_jobs.company_sales_summary,
    table_jobs.spend_correlation_matrix,
    table_jobs.spend_pair_histograms,
    table_jobs.deals_fill_mean,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_and_no_single_partition_window(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bWindow\b", line) and "WindowGroupLimit" not in line:
            below = "\n".join(lines[i + 1 : i + 4])
            assert "SinglePartition" not in below, f"window over one partition:\n{line}\n{below}"


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(table_jobs.stock_price_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(close), IsNotNull(open), LessThan(close,500.0), GreaterThan(open,100.0)]" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = plan_text(text_jobs.word_stats_report(spark, small_dir))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) and all(
        s == "struct<value:string>" for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    )
